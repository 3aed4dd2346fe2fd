"""Reusable DataFrame -> DataFrame steps; each keeps the caller's other columns."""
