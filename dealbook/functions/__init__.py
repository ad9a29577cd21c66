"""Column-expression builders. Everything here returns a pyspark Column and
stays inside the JVM (no Python UDFs)."""
