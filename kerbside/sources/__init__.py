"""Readers and writers for input tables, topics, the landing directory, stored tables and scratch storage."""
