"""Column expressions shared by the operators: rounding, decimals, dates, JSON."""
