"""Column expressions shared by the operators: parsing and text helpers."""
