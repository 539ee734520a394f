"""Column expressions shared by the operators. Nothing in this package triggers a Spark job."""
