"""Jobs on the dependency graph of the indexed distributions."""
