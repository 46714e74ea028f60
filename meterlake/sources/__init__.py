"""Data sources and storage: files, feeds, tables and scratch directories."""
