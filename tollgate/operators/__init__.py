"""DataFrame -> DataFrame operators of the toll audit."""
