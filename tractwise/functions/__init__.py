"""Column expressions for strict numeric parsing, JSON, geographic codes, markup and geometry."""
