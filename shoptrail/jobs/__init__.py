"""Batch jobs that write reports and keep stored tables up to date."""
