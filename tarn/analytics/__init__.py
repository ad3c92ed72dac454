"""KPI views, dashboards and reports."""
