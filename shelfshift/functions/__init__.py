"""Column expressions for timestamps, text and user-entered values. All of them run in the JVM."""
