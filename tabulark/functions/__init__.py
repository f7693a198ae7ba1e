"""Column expressions and small executor-side helpers that operate on individual values."""
