"""Batch jobs that read files or stored tables and write their results."""
