"""Readers for the landed tables and poll responses, and the table sinks."""
