"""DataFrame-to-DataFrame building blocks, grouped by domain."""
