"""Column-level building blocks that stay inside the JVM wherever Spark has the primitive."""
