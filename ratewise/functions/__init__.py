"""Column expressions shared by the operators: calendar, text, paths, XML."""
