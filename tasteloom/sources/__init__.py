"""Reading and writing tables: declared schemas, CSV, Parquet, versioned tables and results."""
