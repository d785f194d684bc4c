"""Hospital operations analytics on Apache Spark: census, alerts and models from event feeds."""

__version__ = "0.1.0"
