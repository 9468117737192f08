"""DataFrame transformations used by the jobs, and the skew-safe building blocks they share."""
