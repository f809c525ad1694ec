"""Column expressions for text, file paths, timezone-naive timestamps and process capability statistics."""
