"""Distributed blood-count diagnosis pipeline on Spark.

Ingest panels and diagnoses, derive features, train and score classifiers,
check data integrity, and audit and mitigate model bias, with every step a
DataFrame plan so rows stay on the executors.
"""

__version__ = "0.1.0"
