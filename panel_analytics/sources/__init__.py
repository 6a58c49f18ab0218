"""Readers for the stored tables and delivered files, and the CSV and table sinks."""
