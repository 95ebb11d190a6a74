"""Readers and writers: catalogue tables, delimited text and broker records."""
