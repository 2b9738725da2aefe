"""DataFrame-to-DataFrame steps: ingest chain, merging writes, bucketed series, status, publishing and export."""
