"""Load KPI exports into the warehouse fact table and query it for dashboards."""
