"""Column expressions for string cleaning, field types, calendar attributes and decimal amounts."""
