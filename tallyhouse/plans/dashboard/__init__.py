"""Sales dashboard datasets: a denormalized star schema extract, and sales versus forecast."""
