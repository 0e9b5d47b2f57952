"""Air-quality features, models and forecasts for many locations, on Spark."""

__version__ = "0.1.0"
