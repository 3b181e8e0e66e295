"""Outputs: text, CSV and any-format files, hourly archives, keyed upserts
and exactly-once appends."""
