"""Sinks for keyed tables, search clusters, files, the console and user-defined writers."""
