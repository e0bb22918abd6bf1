"""DataFrame transformations and models that are independent of any data source."""
