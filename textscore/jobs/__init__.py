"""Batch jobs that read, transform and write: training, loading, merging, publishing and exporting."""
