"""Reports on sales transactions."""
