"""Data quality checks for build-blocking errors and records dropped or orphaned by the merge."""
