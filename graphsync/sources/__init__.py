"""Reading delivered and stored tables, and writing new table versions."""
