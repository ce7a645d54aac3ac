"""Column expressions: numbers, text, calendar periods, units and aggregates."""
