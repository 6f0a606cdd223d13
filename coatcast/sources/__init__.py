"""Readers and writers for study tables, text and binary files, and job outputs."""
