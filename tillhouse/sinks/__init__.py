"""Sinks for warehouse tables, incremental load state and file exports."""
