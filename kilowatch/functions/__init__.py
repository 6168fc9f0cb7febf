"""Column expressions for numbers, timestamps, JSON and CSV text. All of them run in the JVM."""
