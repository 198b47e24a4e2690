"""Writers for text lines, delimited lines, per-route folders and tables."""
