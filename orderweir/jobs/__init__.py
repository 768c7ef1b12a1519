"""Batch jobs that rebuild and repair the keyed table and the search index."""
