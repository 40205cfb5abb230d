"""DataFrame transformations shared across jobs. Each preserves parallelism under key skew."""
