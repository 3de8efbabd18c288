"""Output sinks: snapshots, incrementally updated tables and compressed publications."""
