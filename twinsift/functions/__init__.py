"""Column expressions and supporting array helpers."""
