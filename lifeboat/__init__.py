"""lifeboat: survival-classification workloads on Spark.

Raw passenger manifests go in; profiles, feature tables, fitted classifiers,
tuning tables and scored tables come out. Every job is a function of a
``SparkSession`` and the folder holding the tables, returning a DataFrame.
"""

__version__ = "0.1.0"
