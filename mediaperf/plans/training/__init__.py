"""Jobs that train, compare, explain and apply models."""
