"""Batch jobs that write tables and extracts to caller-specified directories."""
