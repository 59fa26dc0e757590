"""Column expressions for text, dates, coordinates, labels, JSON and deterministic random values."""
