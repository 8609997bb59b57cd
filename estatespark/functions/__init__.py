"""Column expressions: calendar parts, rescaling, narrowing and row hashing."""
