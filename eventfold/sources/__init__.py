"""Readers: stored tables, text and JSON files, file streams, message logs."""
