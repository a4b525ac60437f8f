"""Column expressions: parsing, rates, survival and the curve model."""
