"""Column expressions: distances, numeric guards and vector arithmetic."""
