"""Column expressions that clean and compare single values."""
