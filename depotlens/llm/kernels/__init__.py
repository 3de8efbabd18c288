"""Array code that runs inside tasks, on one bounded batch or shard at a time."""
