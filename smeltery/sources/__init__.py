"""Data sources and sinks: lake tables, databases, export files and scratch space."""
