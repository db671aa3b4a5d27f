"""Column expressions: parsing, text folding, calendars and classification."""
