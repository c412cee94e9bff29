"""Column expressions for timestamps, geospatial data, rounding, road domain rules and JSON formats."""
