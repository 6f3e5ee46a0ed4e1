"""leadlens: lead-marketplace funnel analytics as Spark DataFrame jobs.

Every job is a function of DataFrames (or of a SparkSession and the folder
holding the tables) that returns a lazy DataFrame, so Catalyst can prune
columns, push filters into the Parquet scan and plan the shuffles.
"""

__version__ = "0.1.0"
