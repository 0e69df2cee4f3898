"""Refine operational tables through bronze, silver and gold layers on stock PySpark."""
