"""Reports for dashboards: station load, line statuses over time, line coverage, and sketch-based estimates."""
