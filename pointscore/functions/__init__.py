"""Column-level helpers: native Spark expressions shared by the operators."""
