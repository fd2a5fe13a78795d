"""Models learned from GPS tracks: travel times, lateness, link clusters, trip progress, route shapes and devices."""
