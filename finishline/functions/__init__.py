"""Column expressions that parse and format race values, all JVM-side."""
