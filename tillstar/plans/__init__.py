"""Multi-step jobs: the batch load, the enrichment batch and the whole warehouse script."""
