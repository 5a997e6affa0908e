"""DataFrame transformations, grouped by business domain."""
