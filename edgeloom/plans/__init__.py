"""Utilities for scalable jobs: temporary tables, salted joins and global ordering."""
