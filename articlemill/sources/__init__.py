"""Readers and writers for the tables, JSON Lines files and reports under a data root."""
