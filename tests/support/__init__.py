"""Test data builders and reference geometry implementations independent of the library."""
