"""Table and log sinks. Writes are atomic, and each table has a single writer at a time."""
