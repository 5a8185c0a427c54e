"""Column expressions: lines, value parsers, rounding and number text."""
