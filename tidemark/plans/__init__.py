"""Whole jobs: building, refreshing and publishing the warehouse."""
