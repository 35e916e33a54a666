"""Utilities for reading raw tables and writing derived tables."""
