"""Readers, parsers and storage helpers for all file and database I/O."""
