"""DataFrame transformations that make up the settlement pipeline."""
