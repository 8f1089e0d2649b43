"""Column expressions: times, measures, parsing, names and geometry."""
