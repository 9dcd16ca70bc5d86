"""Reading raw and typed hire tables, and storing tables as versioned Parquet."""
