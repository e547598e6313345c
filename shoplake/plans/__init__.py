"""Whole jobs over a table folder: layer tables, reports and analytics."""
