"""DataFrame steps of the trip jobs and general graph helpers."""
