"""Readers for input tables and feeds, and storage for results."""
