"""Column expressions for parsing and cleaning raw inventory text. All of them run in the JVM."""
