"""Typed scans of the raw input tables."""
