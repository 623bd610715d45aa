"""Column expressions. Each takes columns and returns a column, and all of them run in the JVM."""
