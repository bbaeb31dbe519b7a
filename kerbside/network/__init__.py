"""Stop network analysis: proximity, connectivity, travel times and centrality."""
