"""Readers and writers for lakehouse files and tables."""
