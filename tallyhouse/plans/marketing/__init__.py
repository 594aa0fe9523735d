"""Advertising spend allocation and returns by listing and listing family."""
