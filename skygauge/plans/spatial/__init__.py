"""Spatial analysis jobs that relate places by geographic position."""
