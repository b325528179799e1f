"""Batch jobs that write and validate stored tables."""
