"""Pharmacy claims analytics on Apache Spark.

A pharmacy (``npi``) belongs to a chain and submits a claim whenever it fills a prescription for a drug
(``ndc``). A revert cancels a claim. This package loads and validates those three datasets and turns them
into reports on prices, quantities and reverts, in batch, incrementally or as streams.
"""

__version__ = "0.1.0"
