"""DataFrame operators: ingestion, station dimension, enrichment, windows, quality and paging."""
