"""Build, store, slice and incrementally update the star schema tables."""
