"""Multi-step jobs that orchestrate ingestion, warehouse builds and data quality checks."""
