"""NumPy routines that run on one Arrow batch of geometries inside a Spark task."""
