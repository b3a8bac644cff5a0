"""Metrics and drill-downs for the sales and executive dashboards."""
