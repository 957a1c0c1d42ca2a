"""Analyses beyond the standard dashboards: attribution, cohorts, trends, customers and messaging."""
