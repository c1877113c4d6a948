"""District crime analytics on Spark: from raw returns to risk tiers and reports."""

__version__ = "0.1.0"
