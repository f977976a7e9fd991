"""Column expressions shared by the operators; all stay inside JVM codegen."""
