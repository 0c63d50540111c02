"""Declared schemas, readers and writers for the tables of the system."""
