"""Column expressions for calendar parts, labels and rounding."""
