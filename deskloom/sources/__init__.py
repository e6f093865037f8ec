"""Readers and writers for declared tables, CSV and JSON files, and stores with atomic commits."""
