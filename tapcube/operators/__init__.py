"""DataFrame operators: the unified tap table, reports and quality checks."""
