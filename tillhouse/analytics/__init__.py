"""Reports and audits: each reads a source location and returns a DataFrame."""
