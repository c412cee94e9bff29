"""Traffic analytics: camera statistics, congestion and the road network."""
