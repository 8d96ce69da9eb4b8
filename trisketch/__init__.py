"""Spark library for triangle analytics on edge tables and batch or streaming frequency sketches."""

__version__ = "0.1.0"
