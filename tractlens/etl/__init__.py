"""Transformations from delivered files and raw tables to dimension and fact rows."""
