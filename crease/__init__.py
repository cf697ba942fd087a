"""crease: cricket ball-by-ball analytics on Spark DataFrames.

The library turns a raw ball feed, uploaded score sheets and provider career
records into clean tables, scorecards, player statistics, matchup outcome
probabilities, player segments and per-over prediction models.  Every
operator is a function from DataFrames to DataFrames built on the DataFrame
API and ``pyspark.ml``; nothing collects a fact table to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
