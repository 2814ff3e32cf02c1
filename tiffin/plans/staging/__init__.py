"""Staging layer: raw copies of the sources, each loaded incrementally from its own cursor."""
