"""Chunks: fixed-length time windows of a drive, with their features and descriptions."""
