"""General-purpose, skew-resistant DataFrame operators. None shuffles all of a key's rows to one task."""
