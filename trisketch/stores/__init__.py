"""Persistent, incrementally updated stores for graphs, sketches and counts."""
