"""DataFrame-to-DataFrame operators: ingest, ordering scans, windows, ranking,
visitor counting, joins, monitoring and profile statistics."""
