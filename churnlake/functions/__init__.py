"""Column functions built only from Spark's JVM-side expressions."""
