"""Readers and writers for the landing folder and the warehouse tables."""
