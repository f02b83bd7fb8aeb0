"""Column expressions shared by the operators: paths, casts, value tests and geometry."""
