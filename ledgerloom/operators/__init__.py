"""DataFrame transformations that implement the business rules, independent of storage locations."""
