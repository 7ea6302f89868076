"""Row lookup, version resolution and raw frame decoding for the two log tables."""
