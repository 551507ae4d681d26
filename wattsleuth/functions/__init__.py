"""Column expressions for parsing raw fields and computing features."""
