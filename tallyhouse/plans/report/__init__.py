"""The weekly multi-channel report: sales, marketing cost and unit targets in one table."""
