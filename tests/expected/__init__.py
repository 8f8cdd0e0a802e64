"""What each job must return, worked out by brute force in plain Python.

A function here has the name of its job, takes the input tables and yields the expected rows.
"""

EXPECTED = {}


def register_expected(schema):
    """Register the expected rows of a job, with the columns that it must have."""

    def register(rows):
        EXPECTED[rows.__name__] = schema, rows
        return rows

    return register
