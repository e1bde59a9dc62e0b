"""Readers of the raw export tables and writers of result tables."""
