"""DataFrame transformations that are independent of storage paths and table names."""
