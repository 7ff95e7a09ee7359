"""Reusable DataFrame transformations that do not depend on table names."""
