"""Readers for landed tables and files, with declared schemas."""
