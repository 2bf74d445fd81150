"""Spatial joins of points, ride lines and polygons with a table of zones."""
