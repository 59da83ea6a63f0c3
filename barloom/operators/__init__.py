"""DataFrame transformations that process all symbols at once and do not write tables."""
