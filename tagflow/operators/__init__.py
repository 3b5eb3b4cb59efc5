"""DataFrame -> DataFrame transformations, each a native Spark plan."""
