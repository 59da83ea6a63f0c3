"""Column expressions: missing values, time arithmetic and lenient parsing."""
