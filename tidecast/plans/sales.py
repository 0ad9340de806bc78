"""Jobs that build the daily sales series and run the seasonal baseline on it.

Series D is the daily Revenue and COGS of valid order lines, one row per day
from the first to the last day with sales, zero-filled. Every forecast and
feature job starts from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators import baseline as bl
from tidecast.operators.orders import valid_lines
from tidecast.operators.rollup import daily_sales, product_daily_revenue
from tidecast.session import scratch_path
from tidecast.sources.files import write_csv, write_parquet
from tidecast.sources.tables import Tables


def sales_lines(spark: SparkSession, folder: str, product_columns: tuple[str, ...] = ()) -> DataFrame:
    """Valid order lines with day, revenue and cost, read from ``folder``."""
    t = Tables(spark, folder)
    return valid_lines(t.shop_orders, t.order_lines, t.products, product_columns)


def series_d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily Revenue and COGS of all valid lines, zero-filled between first and last sale."""
    return daily_sales(sales_lines(spark, folder))


def daily_sales_rollup(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Series D: date, Revenue, COGS; written as Parquet to ``output``, or to a new folder under the shared root."""
    path = output or scratch_path(spark, "daily-sales")
    write_parquet(series_d(spark, folder), path)
    return spark.read.parquet(path)


def category_daily_sales(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Series D split by product category, each category zero-filled over its own span.

    The table is written as Parquet partitioned by category to ``output``, or to a new folder under the shared root.
    """
    d = daily_sales(sales_lines(spark, folder, ("category",)), keys=["category"])
    path = output or scratch_path(spark, "category-sales")
    write_parquet(d, path, partition_by=["category"])
    return spark.read.schema(d.schema).parquet(path).select(*d.columns)


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per product over each product's own span."""
    return product_daily_revenue(sales_lines(spark, folder))


def horizon_spine(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product category and horizon date (2023-01-01 to 2024-07-01)."""
    cats = Tables(spark, folder).products.select("category").where(F.col("category").isNotNull()).distinct()
    return bl.horizon_for(cats, ["category"])


def annual_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals of series D with their year-on-year change over the complete years."""
    return bl.annual_totals(series_d(spark, folder)).select(
        "year", "Revenue", "COGS", "days", "revenue_change", "cogs_change"
    )


def annual_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric-mean yearly growth factor per target."""
    return bl.annual_growth(bl.annual_totals(series_d(spark, folder)))


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Scale-free seasonal profile of series D by month and day."""
    return bl.seasonal_index(series_d(spark, folder))


def seasonal_forecast(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Baseline forecast of series D for the horizon, as exported (Date text, rounded values).

    The forecast is written as one headed CSV file (Date, Revenue, COGS) to ``output``, or to a new folder under
    the shared root.
    """
    out = bl.forecast_file_rows(bl.seasonal_forecast(series_d(spark, folder)))
    path = output or scratch_path(spark, "forecast")
    write_csv(out.orderBy("Date"), path, single_file=True)
    return spark.read.schema(out.schema).option("header", True).csv(path)


def seasonal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of the baseline on 2021-2022, fitted on all history."""
    return bl.seasonal_backtest(series_d(spark, folder))


def baseline_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline fitted to 2020 and scored on the held-out 2021-2022."""
    return bl.baseline_holdout(series_d(spark, folder))


def forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min and max of the unrounded baseline forecast and its mean margin."""
    return bl.forecast_summary(bl.seasonal_forecast_values(series_d(spark, folder)))


def category_seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The baseline run per product category, all categories in one plan."""
    return bl.seasonal_forecast(category_daily_sales(spark, folder), keys=["category"])


def category_baseline_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per product category: the baseline fitted to 2020 and scored on 2021-2022 (RMSE, MAE, R^2, MAPE)."""
    return bl.baseline_holdout(category_daily_sales(spark, folder), keys=["category"])


def daily_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns, first and last date and zero-revenue days of series D."""
    d = series_d(spark, folder)
    return d.agg(
        F.count("*").alias("rows"), F.lit(len(d.columns)).alias("columns"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.count(F.when(F.col("Revenue") == 0, 1)).alias("zero_revenue_days"),
    )


def top_products_by_year(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each year, with quantity sold."""
    from tidecast.operators.ranking import top_k_per_group

    lines = sales_lines(spark, folder)
    yearly = lines.groupBy(F.year("day").alias("year"), "product_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("quantity")
    )
    top = top_k_per_group(yearly, ["year"], [F.desc("revenue"), F.asc("product_id")], k)
    names = Tables(spark, folder).products.select(
        "product_id", F.regexp_replace("product_name", r"^\s+|\s+$", "").alias("product_name")
    )
    from tidecast.operators.joins import join_small

    out = join_small(top, names, "product_id", "left")
    return out.select("year", "rank", "product_id", "product_name", "revenue", "quantity")
