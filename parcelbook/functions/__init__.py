"""Column expressions for timestamp arithmetic, fact table keys and strict JSON parsing."""
