"""Column functions. All are row-wise built-in expressions, so they work in batch and streaming queries."""
