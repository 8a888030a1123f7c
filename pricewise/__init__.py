"""pricewise: tabular regression on Spark, with house-price prediction as the worked example.

Reads typed tables and uploaded CSV text, fills missing values, assembles features, trains
tree, forest, boosted-tree and linear models with ``pyspark.ml``, scores listings in batch or
as a stream, and grades prediction runs against revealed prices.  Every job is a DataFrame
plan; only fitted models and scalar settings reach the Spark driver.
"""

__version__ = "0.1.0"
