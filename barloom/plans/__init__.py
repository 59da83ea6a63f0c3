"""Batch jobs that compose operators over lake tables. Every job is safe to rerun."""
