"""Column expressions composed of built-in Spark functions. All of them run in the JVM, without Python UDFs."""
