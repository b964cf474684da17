"""Price changes between sales of the same parcel, and a price index made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import nan_to_null
from quarry.operators.cleaning import first_of_groups
from quarry.operators.kernels import index_levels_frame
from quarry.plans.sales import fill_address
from quarry.sources.tables import read_table


def priced_sales(sales: DataFrame) -> DataFrame:
    """``(unique_id, parcel_id, sale_date, sale_price)`` of real sales: double-keyed ones are
    removed, and then those without a price above 0. ``sale_date`` is a calendar date."""
    filled = fill_address(sales.select("unique_id", "parcel_id", "property_address", "sale_price", "legal_reference", F.to_date("sale_date").alias("sale_date")))
    keys = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
    once = first_of_groups(filled, keys, "unique_id")
    return once.where(~F.isnan("sale_price") & (F.col("sale_price") > 0)).select("unique_id", "parcel_id", "sale_date", "sale_price")


def resale_price_changes(sales: DataFrame) -> DataFrame:
    """Every sale of a parcel that was sold before, compared with the sale just before it.
    Sales of one day are in order of their ids. One task sorts the sales of one parcel."""
    order = Window.partitionBy("parcel_id").orderBy("sale_date", "unique_id")
    before = F.lag(F.struct("unique_id", "sale_price", "sale_date")).over(order)
    pairs = priced_sales(sales).withColumn("_before", before).where("_before IS NOT NULL")
    previous = F.col("_before.sale_price")
    return pairs.select(
        "unique_id", "parcel_id", "sale_date", "sale_price",
        F.col("_before.unique_id").alias("previous_unique_id"), previous.alias("previous_price"),
        F.date_diff("sale_date", "_before.sale_date").alias("days_held"),
        ((F.col("sale_price") - previous) / previous * 100).alias("price_change_pct"),
    )


def price_index(sales: DataFrame) -> DataFrame:
    """Quarterly price index (earliest quarter: 100) from parcels sold more than once.

    Each sale is compared with the parcel's sale before it, so the index does not depend on
    which parcels happen to sell. The pairs are summed up by their two quarters; only
    these sums, whose number the calendar bounds, reach the one task that fits the levels.
    ``price_index`` is NULL where no chain of pairs links a quarter to the earliest.
    """
    order = Window.partitionBy("parcel_id").orderBy("sale_date", "unique_id")
    dated = priced_sales(sales).withColumn("period", F.trunc("sale_date", "quarter"))
    pairs = dated.select(
        "period", F.lag("period").over(order).alias("previous"),
        (F.ln("sale_price") - F.ln(F.lag("sale_price").over(order))).alias("growth"),
    )
    sums = pairs.groupBy("period", "previous").agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))
    levels = sums.groupBy().applyInPandas(index_levels_frame, "period date, pairs bigint, level double")
    return levels.select(F.col("period").alias("quarter"), "pairs", (F.exp(nan_to_null("level")) * 100).alias("price_index"))


def price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_index(read_table(spark, tables_dir, "property_sales"))


def resale_price_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resale_price_changes(read_table(spark, tables_dir, "property_sales"))


RESALE_PRICE_CHANGES_SQL = """
WITH donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor FROM property_sales WHERE property_address IS NOT NULL GROUP BY 1
),
keyed AS (
  SELECT s.*, s.sale_date::DATE AS day,
         row_number() OVER (PARTITION BY s.parcel_id, coalesce(property_address, donor), sale_price, s.sale_date::DATE, legal_reference
                            ORDER BY unique_id) AS copy
  FROM property_sales s LEFT JOIN donors USING (parcel_id)
),
pairs AS (
  SELECT unique_id, parcel_id, day, sale_price, lag(unique_id) OVER p AS previous_unique_id, lag(sale_price) OVER p AS previous_price,
         (day - lag(day) OVER p)::INT AS days_held
  FROM keyed WHERE copy = 1 AND sale_price > 0 AND NOT isnan(sale_price)
  WINDOW p AS (PARTITION BY parcel_id ORDER BY day, unique_id)
)
SELECT unique_id, parcel_id, day AS sale_date, sale_price, previous_unique_id, previous_price, days_held,
       (sale_price - previous_price) / previous_price * 100 AS price_change_pct
FROM pairs WHERE previous_unique_id IS NOT NULL
"""
