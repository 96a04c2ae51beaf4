"""Column expressions shared by the operators: JSON access, key parsing, text formats."""
