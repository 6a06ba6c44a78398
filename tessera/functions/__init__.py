"""Column expressions shared by batch and stream jobs (all JVM-side, no Python UDFs)."""
