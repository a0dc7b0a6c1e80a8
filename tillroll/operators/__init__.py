"""DataFrame-to-DataFrame operations: marts, checks, keys, enrichment."""
