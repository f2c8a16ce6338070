"""Column-level rules as Spark expressions. Each takes columns or column names and returns a column."""
