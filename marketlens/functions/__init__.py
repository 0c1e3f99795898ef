"""Column-level helpers shared by the operators: dates, money, rounding and text."""
