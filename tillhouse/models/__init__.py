"""Models trained on receipt data."""
