"""Batch jobs that write tables to an output directory. Each job is safe to interrupt at any point and rerun."""
