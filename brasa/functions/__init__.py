"""Column expressions shared by the operators: text repair, calendar fields, tail probabilities."""
