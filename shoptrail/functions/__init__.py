"""Column expressions for the fields of an action."""
