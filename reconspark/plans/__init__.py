"""Whole runs composed from operators: daily validation, run history, backfills."""
