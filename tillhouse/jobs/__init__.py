"""Batch loads: each reads a source location and writes tables under an output location."""
