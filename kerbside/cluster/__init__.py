"""Cluster utilities: shared storage, size-aware broadcasts and data skew handling."""
