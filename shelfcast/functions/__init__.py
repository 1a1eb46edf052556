"""Column expressions for the formulas and business rules used by the operators."""
