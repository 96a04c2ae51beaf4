"""Readers and writers: landing tables, the fetcher, CSV exchange and table versions."""
