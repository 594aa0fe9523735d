"""Sales line analyses: trends, customers, catalogue, plans and ingestion."""
