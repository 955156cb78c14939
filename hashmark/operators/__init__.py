"""DataFrame transformations. They take no paths; jobs handle reading and writing."""
