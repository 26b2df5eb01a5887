"""Column expressions. String arguments are column names or Spark SQL expressions."""
