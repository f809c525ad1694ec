"""Process and quality analytics for a circuit-board plant, on Spark.

The library joins each panel's equipment logs with its lot's wait time before each operation,
its product attributes and its measured hole position deviations.
"""

__version__ = "0.2.0"
