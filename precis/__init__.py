"""precis: Spark-native feature engineering, splitting, scoring and evaluation
for short summaries written against a source prompt.

Every operator maps DataFrames to DataFrames; jobs in :mod:`precis.plans`
read the raw tables from a folder and return (and, where they curate a
table, also write) their result.
"""

__version__ = "0.1.0"
