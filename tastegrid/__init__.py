"""Location-aware restaurant recommendations on Spark."""

__version__ = "0.1.0"
