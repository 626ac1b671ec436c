"""Batch and streaming data jobs on PySpark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, and
``sources`` provides readers and writers. These are composed into batch jobs in ``plans`` and
streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
