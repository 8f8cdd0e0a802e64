"""Column expressions for geometry, tiles, paths and typed values."""
