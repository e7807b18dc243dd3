"""DataFrame -> DataFrame operators of the irrigation jobs."""
