"""The detail layer: typed and validated dimensions around the product sales fact."""
