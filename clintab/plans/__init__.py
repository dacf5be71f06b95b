"""Clinical derivations: disposition, subject level, safety, quality, upkeep."""
