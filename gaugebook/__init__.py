"""Spark jobs that load, validate and summarise daily weather-station records."""

__version__ = "0.1.0"
