"""Column-level helpers; each returns a ``Column`` and runs JVM-side."""
