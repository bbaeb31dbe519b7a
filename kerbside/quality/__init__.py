"""Data quality checks for the models, and audits of the feed and the landing directory."""
