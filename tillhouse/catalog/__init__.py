"""Product catalog pipeline: API ingestion, landing, typed snapshots and version history."""
