"""Column builders: vectorised Spark expressions shared by the operators."""
