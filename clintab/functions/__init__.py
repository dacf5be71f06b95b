"""Column helpers: each takes and returns ``Column`` objects (no Python UDFs)."""
