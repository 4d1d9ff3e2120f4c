"""Warehouse stock consolidation, reporting and analytics on Apache Spark."""

from stockloom.inventory import Inventory

__all__ = ["Inventory"]
