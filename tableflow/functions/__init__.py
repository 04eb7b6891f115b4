"""Column expressions and caller-supplied row mappings."""
