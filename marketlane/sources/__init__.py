"""Readers and writers for the shop tables, request logs and snapshots."""
