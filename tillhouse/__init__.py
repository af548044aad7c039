"""Spark jobs that load a cafe chain's point-of-sale (POS) feeds and finance files into warehouse tables."""

__version__ = "0.1.0"
