"""Reusable DataFrame transformations for the jobs in ``cartcast.plans``."""
