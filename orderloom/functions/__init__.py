"""Column expressions for money, text and time. All of them are built-in functions that run in the JVM."""
