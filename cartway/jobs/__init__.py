"""Batch jobs that publish files or maintain tables. Each is safe to rerun after an interruption."""
