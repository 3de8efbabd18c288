"""Jobs that ingest sources and raw downloads and merge them into stored tables."""
