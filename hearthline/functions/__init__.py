"""Column expressions for parsing, arithmetic, dates and housing formulas."""
