"""DataFrame-to-DataFrame operators of the loader and its analyses."""
