"""Product-analytics operators on Apache Spark.

Plain functions that take and return DataFrames: cleaning and profiling,
cohort economics, attribution and revenue metrics, player-event analysis,
experiments, time-series preparation, segmentation and model pipelines.
Every operator is a lazy Spark plan; only fitted parameters and small
reports ever reach the Spark driver.
"""

__version__ = "0.1.0"
