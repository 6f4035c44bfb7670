"""Load, replicate, reconcile, flag and monitor a city's service requests on Spark."""

__version__ = "0.1.0"
