"""Column expressions shared by the reports (pure Spark SQL functions)."""
