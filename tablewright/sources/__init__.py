"""Readers and writers for files, drop folders, databases and incrementally updated tables."""
