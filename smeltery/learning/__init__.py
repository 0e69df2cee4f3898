"""Models that are trained on the lake's tables with Spark and applied as column expressions."""
