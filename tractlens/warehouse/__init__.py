"""Constraints and the two load paths for the eight-table warehouse."""
