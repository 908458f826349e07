"""Jobs of (spark, root, ...) that read the input tables and return a result."""
