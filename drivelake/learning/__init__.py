"""Machine learning on chunks: driving-type clustering, scene labelling, outlier detection and embedding projection."""
