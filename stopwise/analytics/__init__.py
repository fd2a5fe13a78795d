"""Reports built on pings, trips, arrivals and runs."""
