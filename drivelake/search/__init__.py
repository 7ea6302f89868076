"""Chunk search by text, vector or example chunk."""
