"""Fare, duration, ride-type and anomaly detection models."""
