"""DataFrame-to-DataFrame transformations that are independent of how their inputs are stored."""
