"""Inputs, staging, the day-partitioned warehouse, JDBC and CSV export."""
