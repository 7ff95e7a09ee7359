"""Readers and writers for input tables, delivered files and saved results."""
