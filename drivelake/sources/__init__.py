"""Readers and writers for recorder files, chunk files, dataset tables and the store."""
