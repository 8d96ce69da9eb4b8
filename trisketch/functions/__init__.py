"""Column expressions for hashing, parsing, date arithmetic and basic statistics."""
