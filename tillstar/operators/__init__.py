"""DataFrame-to-DataFrame operators: dimensions, checks, facts, enrichment and reports."""
