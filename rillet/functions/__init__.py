"""Column expressions shared by the operators: labels, parsing and rendering."""
