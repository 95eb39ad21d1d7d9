"""DataFrame transformations for counting, encoding, profiling and evaluation."""
