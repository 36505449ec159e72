"""Readers for stored tables, landed files, publishers and messages."""
