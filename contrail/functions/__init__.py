"""Contract definitions and column expressions."""
