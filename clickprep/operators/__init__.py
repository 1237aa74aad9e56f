"""DataFrame operators: cleaning rules and funnels, dimensions, profiling, features, statistics."""
