"""Reusable DataFrame -> DataFrame steps of the marts."""
