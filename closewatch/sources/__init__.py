"""Readers and writers for warehouse tables, landing files and SQL databases."""
