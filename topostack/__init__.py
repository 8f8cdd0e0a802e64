"""Transform topographic map deliveries into query-ready layers and height-level views on Spark."""

__version__ = "0.1.0"
