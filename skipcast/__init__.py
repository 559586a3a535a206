"""Feature engineering and skip prediction for music play logs on Apache Spark."""

__version__ = "0.1.0"
