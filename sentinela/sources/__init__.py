"""Readers and writers for the raw, trusted and client zones."""
