"""DataFrame transformations. They are independent of storage paths and take business rules as arguments."""
