"""DataFrame-to-DataFrame transformations that do not read input paths or publish output."""
