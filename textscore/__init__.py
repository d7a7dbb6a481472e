"""Train text classifiers, score tables and streams, and maintain a message table with Apache Spark."""

__version__ = "0.1.0"
