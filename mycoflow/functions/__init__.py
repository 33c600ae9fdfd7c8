"""Column-level helpers. All of them build JVM expressions (no Python UDFs)."""
