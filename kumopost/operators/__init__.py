"""DataFrame transformations. They take no paths and can be chained with `DataFrame.transform`."""
