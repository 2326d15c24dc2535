"""DataFrame transformations: the warehouse logic and its building blocks."""
