"""The corpus tests use the session of the other tests."""
