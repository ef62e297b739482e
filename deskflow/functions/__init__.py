"""Column-level helpers: text rules and exact score arithmetic."""
