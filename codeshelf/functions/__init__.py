"""Column expressions shared by the readers, loaders and reports."""
