"""Analytics for large directed graphs, such as follower graphs, built on Spark DataFrames."""

__version__ = "0.1.0"
