"""Readers and writers for landing files, CSV import/export and the tables that jobs persist."""
