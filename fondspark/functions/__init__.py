"""Column builders shared by the operators.  All are Spark built-in expressions."""
