"""Vessel-track analytics and anomaly detection on Apache Spark."""

__version__ = "0.1.0"
