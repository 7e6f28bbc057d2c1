"""Scans, layers, CSV parsing and publishing."""
