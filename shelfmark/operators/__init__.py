"""DataFrame -> DataFrame steps of the catalogue jobs."""
