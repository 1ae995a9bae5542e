"""DataFrame transformations. They take no paths and do not modify the session configuration."""
