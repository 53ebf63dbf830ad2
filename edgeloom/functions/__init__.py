"""Column expressions shared by the operators: text fields, hashes and vectors."""
