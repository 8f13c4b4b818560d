"""Column-level functions: hashing, time parsing, text rules and statistics."""
