"""Column functions: JSON parsing of nested text, metric arithmetic, stored SQL functions."""
