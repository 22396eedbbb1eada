"""Order-form processing for produce-basket hubs, on Apache Spark."""

__version__ = "0.1.0"
