"""DataFrame operators: cleaning, quantiles, profiling, analytics, features and models."""
