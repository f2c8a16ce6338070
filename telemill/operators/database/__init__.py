"""Analysis of the SQL statements found in spans and errors."""
