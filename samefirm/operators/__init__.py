"""DataFrame transformations: the building blocks of the linkage jobs."""
