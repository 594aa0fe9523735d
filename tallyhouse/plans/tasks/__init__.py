"""A task list derived from a log of add, status and remove commands."""
