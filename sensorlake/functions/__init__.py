"""Column-level functions: text casts and the JSON wire format."""
