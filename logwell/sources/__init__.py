"""Readers for the landed tables and for live streams of the same schemas."""
