"""Column expressions: aggregate kernels with the panel's null rules, and geometry."""
