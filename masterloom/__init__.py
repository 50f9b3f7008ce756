"""Spark jobs that build, publish and audit a manufacturer's product master data."""

__version__ = "0.1.0"
