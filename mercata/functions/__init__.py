"""Column expressions shared by every job (no UDFs: all run in the JVM)."""
