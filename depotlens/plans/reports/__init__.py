"""Summary reports, approximate aggregations and similarity searches."""
