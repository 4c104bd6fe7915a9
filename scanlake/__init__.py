"""Audited loading and analysis of vulnerability-scan reports on Apache Spark."""

from scanlake.layouts import QID, R7, SNAPSHOT, Layout
from scanlake.sources.warehouse import Warehouse

__all__ = ["QID", "R7", "SNAPSHOT", "Layout", "Warehouse"]
