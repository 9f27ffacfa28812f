"""Column expressions, and Arrow conversions shared by task functions."""
