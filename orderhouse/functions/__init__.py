"""Column expressions that use only Spark built-in functions, so all rows stay in the JVM."""
