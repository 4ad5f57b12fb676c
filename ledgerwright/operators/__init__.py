"""DataFrame transformations for auditing, repair and reporting."""
