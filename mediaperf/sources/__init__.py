"""Readers for input tables and JSON files, and storage for job output tables."""
