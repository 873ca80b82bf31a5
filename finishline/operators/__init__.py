"""DataFrame-to-DataFrame jobs over the race tables."""
