"""Column expressions composed from Spark's built-in functions, which run in the JVM."""
