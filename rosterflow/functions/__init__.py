"""Column expressions. Everything here is a native Spark expression, so it stays
inside the JVM and whole-stage code generation; no Python runs per row."""
