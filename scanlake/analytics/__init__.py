"""Warehouse reports on vulnerability exposure and how it changes over time."""
