"""Readers for input tables, landing folders, file formats and remote services."""
