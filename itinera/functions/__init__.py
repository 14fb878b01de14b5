"""Column expressions for parsing, rounding, dates, distances and map tiles."""
