"""Readers and writers for input tables, files and job outputs."""
