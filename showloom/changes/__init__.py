"""Incremental table updates from a change data capture (CDC) feed or successive full snapshots."""
