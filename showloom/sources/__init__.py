"""Data sources and sinks: input tables, landed CSV files, the warehouse and scratch storage."""
