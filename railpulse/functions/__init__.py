"""Column expressions: parsing, calendar flags and labels (all JVM-side built-ins)."""
