"""Daily data marts by SKU and store that join sales, catalog and inventory data."""
