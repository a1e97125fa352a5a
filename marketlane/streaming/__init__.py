"""Structured Streaming jobs that keep shop results current as data arrives."""
