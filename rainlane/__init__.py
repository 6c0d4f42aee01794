"""Rainlane: clean, merge and analyse road traffic and weather readings on Spark."""

__version__ = "0.1.0"
