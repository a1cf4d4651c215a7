"""Column expressions: scalar recodes, seeded hashes and numeric special functions."""
