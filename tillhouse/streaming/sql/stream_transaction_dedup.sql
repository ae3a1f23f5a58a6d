SELECT DISTINCT * EXCLUDE (ingested_at) FROM store_transactions
