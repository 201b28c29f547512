"""Batch jobs that read from and write to storage paths. Each is safe to interrupt at any point and rerun."""
