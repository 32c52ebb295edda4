"""Shared test helpers and handwritten fixture tables."""
