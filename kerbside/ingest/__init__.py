"""Ingestion: publish captured responses as messages, land them as files, and load the files into raw tables."""
