"""DataFrame operators: ordering, splits, time series, transformers, metrics, triplets and images."""
