"""DataFrame -> DataFrame operators of the coverage job."""
