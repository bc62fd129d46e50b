"""Column expressions for value parsing, business measures and text keys."""
