"""Column expressions and small helpers used across the operators."""
