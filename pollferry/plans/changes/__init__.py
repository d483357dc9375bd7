"""Incrementally update migrated data with source changes made after the initial export."""
