"""Operators that turn a raw text corpus into training data. Not used by the geospatial code."""
