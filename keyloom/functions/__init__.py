"""Column expressions shared by the operators: JSON typing, tokens and instants."""
