"""Storage I/O for source tables, CSV extracts, the warehouse and scratch space."""
