"""Structured Streaming jobs that incrementally update a store's tables.

Each job monitors input folders, keeps its checkpoint inside the store and returns its running queries. By
default it processes all available data and stops. On restart, it resumes from its checkpoint.
"""
