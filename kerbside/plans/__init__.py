"""Batch jobs that read and write datasets under a storage root."""
