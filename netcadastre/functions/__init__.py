"""Column expressions: geometry on struct/array columns, text rules, arrays."""
