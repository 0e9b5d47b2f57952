"""Column expressions for the air quality index, UTC date arithmetic and numerically safe statistics."""
