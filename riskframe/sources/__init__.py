"""I/O for CSV files, Parquet tables, the warehouse and scratch space."""
