"""Batch jobs that read validated inputs and publish tables. Each is safe to interrupt and rerun."""
