"""meteomart: retail sales enriched with store weather, built on Spark DataFrames.

The library lands sales files and weather documents, types and validates them,
joins each sale to the weather observed at its store that day, writes
day-partitioned Parquet layers and exports finished days to a serving table.
Every function returns a lazy DataFrame (or runs a Spark job at the edges),
so Catalyst prunes columns, pushes filters and picks join strategies.
"""

__all__ = ["session", "tables"]
