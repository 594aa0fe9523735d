"""Regression studies of daily coffee shop revenue and housing block values."""
