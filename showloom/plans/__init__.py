"""Batch jobs that write to a warehouse, and the pipelines that orchestrate them."""
