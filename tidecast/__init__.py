"""tidecast: daily sales analytics and forecasting on Spark.

The library rolls shop transactions up into daily revenue and cost series,
derives calendar, lag, rolling and momentum features, reports on data quality
and correlation, forecasts with a seasonal-growth baseline and with
gradient-boosted trees, and explains those models. Every operator takes and
returns Spark DataFrames.
"""

__all__ = ["config"]
