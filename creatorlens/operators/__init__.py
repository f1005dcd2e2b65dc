"""DataFrame-to-DataFrame steps: ingestion, normalization, scoring, reports."""
