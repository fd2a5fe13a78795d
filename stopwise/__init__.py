"""Bus service analytics on Spark: from raw GPS reports to trips, headways and delays."""

from stopwise.plans.network import Network
from stopwise.plans.trips import TripPlan
from stopwise.rules import Rules

__all__ = ["Network", "Rules", "TripPlan"]
