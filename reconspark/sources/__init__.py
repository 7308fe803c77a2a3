"""Readers: standard tables, portal API responses, delimited folders, databases."""
