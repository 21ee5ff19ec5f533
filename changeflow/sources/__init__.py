"""Readers for change logs, schema history, topic listings and spec files."""
