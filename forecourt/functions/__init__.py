"""Column expressions that parse and normalise ad text. All of them run inside the JVM."""
