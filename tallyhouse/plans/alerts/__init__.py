"""Alerts from several analyses, and a register of the periods when each was open."""
