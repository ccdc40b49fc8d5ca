"""Continuous jobs: price files staged, keyed and aggregated as they arrive."""
