"""Reusable DataFrame transformations for the loading, lookup and inventory jobs."""
