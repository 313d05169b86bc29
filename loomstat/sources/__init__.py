"""Readers for stored tables and raw lines, parsers for delimited text, result writers."""
