"""DataFrame transformations that are independent of the warehouse's storage layer."""
