"""DataFrame-in, DataFrame-out operators of the risk pipeline."""
