"""Readers with declared schemas, and writers for tables and CSV exports."""
