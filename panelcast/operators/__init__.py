"""Lazy transformations from DataFrame to DataFrame."""
