"""Staging, fact and dimension models built from the raw tables, and their maintenance."""
