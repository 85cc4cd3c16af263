"""churnlake: a PySpark engine for customer-churn data.

It takes dated snapshots of customer records from landing CSV files through
exact stratified splits, numeric feature preparation, boosted-tree training
and evaluation, a model-version registry, and batch or streaming scoring of
JSON requests. Every job is a plan of DataFrame, SQL and MLlib operations.
"""

__version__ = "0.1.0"
