"""DataFrame-to-DataFrame operators. Each takes the raw frame store (all loads) unless noted."""
