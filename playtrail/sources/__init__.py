"""Readers and writers for input tables, JSON landing files and the store."""
