"""Readers and writers for input tables, the landing area, the warehouse, CSV and tracker feeds."""
