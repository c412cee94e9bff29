"""Fleet analytics jobs: monitoring, trips, tracks, convoys and fuel."""
