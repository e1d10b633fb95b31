"""Batch jobs that run several analyses and publish their tables together."""
