"""Daily price loading, technical indicators and signal screening on Apache Spark."""

from closewatch.settings import Thresholds, Windows
from closewatch.sources.warehouse import Warehouse

__all__ = ["Thresholds", "Warehouse", "Windows"]
