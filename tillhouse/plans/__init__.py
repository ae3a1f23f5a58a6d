"""Pipeline orchestration: run jobs in order, with retries, resumption and status reporting."""
