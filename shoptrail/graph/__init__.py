"""Iterative algorithms on page, account and product graphs."""
