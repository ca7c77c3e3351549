"""Column expressions: exact arithmetic, codes, text parsing, formatting and p-values."""
