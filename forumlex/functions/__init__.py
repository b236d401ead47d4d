"""Column expressions for text, numbers and CSV fields. All of them run inside the JVM."""
