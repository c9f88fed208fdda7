"""Column helpers shared by the operators: money, rounding and timestamps."""
