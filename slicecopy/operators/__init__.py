"""DataFrame-in, DataFrame-out operators of the migration and its analyses."""
