"""Readers for warehouse tables, spreadsheets, landing zone files, databases and web services."""
