"""Column-level functions: JSON payload codec, positions, UTC time, route geometry, ids."""
