"""Readers and writers for listing data and report tables."""
