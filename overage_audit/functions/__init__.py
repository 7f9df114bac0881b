"""Column expressions shared by every job. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""
