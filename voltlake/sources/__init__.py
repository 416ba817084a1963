"""Readers and writers for the raw fleet feeds."""
