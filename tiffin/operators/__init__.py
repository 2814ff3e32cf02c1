"""General-purpose ``DataFrame -> DataFrame`` operators that tolerate key skew."""
