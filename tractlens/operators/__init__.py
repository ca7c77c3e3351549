"""Generic DataFrame operators with no mortgage-specific logic."""
