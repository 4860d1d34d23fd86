"""Reusable DataFrame transformations and their fitted state."""
