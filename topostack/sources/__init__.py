"""Readers for the object store, archives, shapefiles, the view sheet and loaded layers."""
