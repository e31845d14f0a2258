"""Models trained on the action table."""
