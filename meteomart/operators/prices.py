"""Sales amounts against a price list with periods of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.joins import broadcast_if_small
from meteomart.operators.sales import CLEAN_SALES_SQL, clean_sales
from meteomart.session import checkpointed, use_utc
from meteomart.tables import read_table


def valid_prices(product_prices: DataFrame, wanted: DataFrame) -> DataFrame:
    """The price of each (``product_id``, ``sale_day``) in ``wanted``; of several valid ones the latest to begin.

    Pairs without a valid row, or whose valid row has no price, are left out.
    """
    valid = (F.col("valid_from") <= F.col("sale_day")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("sale_day")))
    return (wanted.join(product_prices, "product_id").where(valid).groupBy("product_id", "sale_day")
            .agg(F.max_by("price", "valid_from").alias("valid_price")).where("valid_price is not null"))


def till_price_audit(sales_raw: DataFrame, product_prices: DataFrame) -> DataFrame:
    """Lines that were not charged at the valid price, per store, product and verdict.

    ``other_price``: the amount fits another price that the list has for the
    product, at any time. ``wrong``: it fits none. The valid price is looked up
    once per product and day, and a charged price is found by its value, so no
    line meets all prices of a long list.
    """
    lines = clean_sales(sales_raw).where(
        "store_id is not null and sale_day is not null and units_sold is not null and sales_amount is not null").select(
        "store_id", "product_id", "sale_day", F.col("units_sold").cast("decimal(10,0)").alias("units"), "sales_amount")
    valid = checkpointed(valid_prices(product_prices, lines.select("product_id", "sale_day").distinct()))
    excess = F.col("sales_amount") - F.col("units") * F.col("valid_price")
    # A charged price has two places; without units no price explains an amount.
    charged = F.when(F.col("units") != 0, F.round(F.col("sales_amount") / F.col("units"), 2).cast("decimal(18,2)"))
    off = (lines.join(broadcast_if_small(valid), ["product_id", "sale_day"]).withColumn("excess", excess)
           .where("excess != 0").withColumn("charged", charged)
           .withColumn("charged", F.when(F.col("charged") * F.col("units") == F.col("sales_amount"), F.col("charged"))))
    listed = product_prices.where("price is not null").select(
        "product_id", F.col("price").cast("decimal(18,2)").alias("charged"), F.lit("other_price").alias("verdict")).distinct()
    return off.join(broadcast_if_small(listed), ["product_id", "charged"], "left").groupBy(
        "store_id", "product_id", F.coalesce("verdict", F.lit("wrong")).alias("verdict")).agg(
        F.count("*").alias("lines"), F.min("sale_day").alias("first_day"), F.max("sale_day").alias("last_day"),
        F.sum("excess").cast("decimal(38,2)").alias("overcharge"))


TILL_PRICE_AUDIT_SQL = f"""
WITH s AS (SELECT store_id, product_id, sale_day, units_sold, sales_amount FROM ({CLEAN_SALES_SQL}) c
           WHERE store_id IS NOT NULL AND sale_day IS NOT NULL AND units_sold IS NOT NULL AND sales_amount IS NOT NULL),
k AS (SELECT product_id, sale_day, price FROM (
        SELECT d.product_id, d.sale_day, p.price,
               row_number() OVER (PARTITION BY d.product_id, d.sale_day ORDER BY p.valid_from DESC) AS rn
        FROM (SELECT DISTINCT product_id, sale_day FROM s) d JOIN product_prices p ON p.product_id = d.product_id
         AND p.valid_from <= d.sale_day AND (p.valid_to IS NULL OR p.valid_to >= d.sale_day)) x
      WHERE rn = 1 AND price IS NOT NULL),
v AS (SELECT s.*, s.sales_amount - s.units_sold * k.price AS excess,
             CASE WHEN s.sales_amount = s.units_sold * k.price THEN 'right'
                  WHEN EXISTS (SELECT 1 FROM product_prices p WHERE p.product_id = s.product_id
                               AND s.sales_amount = s.units_sold * p.price) THEN 'other_price'
                  ELSE 'wrong' END AS verdict
      FROM s JOIN k ON k.product_id = s.product_id AND k.sale_day = s.sale_day)
SELECT store_id, product_id, verdict, count(*) AS lines, min(sale_day) AS first_day, max(sale_day) AS last_day,
       CAST(sum(excess) AS DECIMAL(38,2)) AS overcharge
FROM v WHERE verdict <> 'right' GROUP BY store_id, product_id, verdict
"""


def run_till_price_audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return till_price_audit(read_table(spark, root, "sales_raw"), read_table(spark, root, "product_prices"))
