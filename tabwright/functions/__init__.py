"""Column expressions. All except ``vectors.map_vectors`` are evaluated in the JVM."""
