"""Incremental loads that process the data received since their last run and then stop."""
