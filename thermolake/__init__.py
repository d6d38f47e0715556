"""Sensor-reading analytics on Spark: clean raw temperature logs, load them once
into a typed readings table, and compute the per-device, hour-of-day and daily
views plus the dashboard figures derived from them."""

__version__ = "0.1.0"
