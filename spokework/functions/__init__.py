"""Column expressions and general DataFrame utilities used by the operators."""
