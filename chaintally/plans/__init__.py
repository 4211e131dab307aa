"""Batch jobs that build, publish, export, repair and audit the holdings snapshots."""
