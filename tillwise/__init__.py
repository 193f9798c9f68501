"""tillwise: customer analytics for retail invoice data on Apache Spark.

The library turns raw invoice lines into cleaned sales, per-customer
features and targets, customer segments (K-means, K-medoids, DBSCAN and
Ward), product association rules, and model comparisons with
cross-validation, ROC curves and bootstrap intervals. Every operator takes
and returns Spark DataFrames so that the work runs on the cluster.
"""

__version__ = "0.1.0"
