"""Storage layer: keyed Parquet tables, the warehouse and scratch space."""
