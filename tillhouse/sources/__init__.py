"""Layout definitions and readers for the feeds and reports."""
