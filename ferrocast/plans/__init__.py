"""DataFrame transformations that implement the forecast, shared by batch and streaming jobs."""
