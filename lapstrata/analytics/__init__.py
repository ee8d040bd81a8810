"""Reports on results, laps, teammates and ratings, computed from the latest row per key."""
