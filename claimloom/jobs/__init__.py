"""Batch jobs that write to the lakehouse. Each is safe to rerun after an interruption."""
