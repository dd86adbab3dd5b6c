"""Typing, profiling and checking of landed sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import parsing as P
from meteomart.functions.text import transaction_id
from meteomart.operators.joins import broadcast_if_small
from meteomart.operators.sequence import dense_positions
from meteomart.session import checkpointed, scratch_path, use_utc
from meteomart.tables import read_table

RAW_SALES_COLUMNS = [
    "transaction_id", "store_id", "sale_date", "product_id", "product_name",
    "units_sold", "sales_amount", "date_key", "file_name",
]

CLEAN_SALES_SQL = r"""
SELECT transaction_id, store_id,
       CASE WHEN regexp_full_match(sale_date, '\d{8} \d{2}:\d{2}:\d{2}')
            THEN CAST(try_strptime(sale_date, '%Y%m%d %H:%M:%S') AS DATE) END AS sale_day,
       product_id, product_name,
       CASE WHEN regexp_full_match(trim(units_sold), '[+-]?\d+(\.0|\.00)?')
            THEN try_cast(regexp_extract(trim(units_sold), '^([+-]?\d+)', 1) AS INTEGER) END AS units_sold,
       CASE WHEN regexp_full_match(trim(sales_amount), '[+-]?\d+(\.\d+)?')
            THEN try_cast(round(try_cast(regexp_extract(trim(sales_amount), '^[+-]?\d+(\.\d{1,3})?')
                                             AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END
            AS sales_amount,
       date_key, file_name
FROM sales_raw
"""


def clean_sales(sales_raw: DataFrame) -> DataFrame:
    """Type every landed line, keeping all lines and repeats.

    ``sale_day`` is null unless the text is an exact, real ``yyyyMMdd HH:mm:ss``
    time; units and amount are null unless they are plain numbers.
    """
    return sales_raw.select(
        "transaction_id",
        "store_id",
        P.sale_day("sale_date").alias("sale_day"),
        "product_id",
        "product_name",
        P.whole_units("units_sold").alias("units_sold"),
        P.money("sales_amount").alias("sales_amount"),
        "date_key",
        "file_name",
    )


def typed_lines(sales_raw: DataFrame) -> DataFrame:
    """clean_sales plus the raw sale time, for hour-of-day work."""
    return sales_raw.select(
        "store_id",
        "sale_date",
        P.sale_day("sale_date").alias("sale_day"),
        "product_id",
        "product_name",
        P.whole_units("units_sold").alias("units_sold"),
        P.money("sales_amount").alias("sales_amount"),
        "date_key",
        "file_name",
    )


# ---------------------------------------------------------------- rejects

REJECT_REASONS = ("bad_sale_date", "late_line", "missing_store", "bad_units", "bad_amount")


def sales_rejects(sales_raw: DataFrame) -> DataFrame:
    """Every line with at least one reason it cannot reach gold or carries unusable values.

    Output: the raw line plus ``reasons`` (array of reason codes). Lines are
    filtered on plain flags first; the array is built only for rejected lines.
    """
    typed = sales_raw.select(
        *RAW_SALES_COLUMNS,
        P.sale_day("sale_date").alias("sale_day"),
        P.whole_units("units_sold").alias("_units"),
        P.money("sales_amount").alias("_amount"),
    )
    flags = _reason_flags(units="_units", amount="_amount")
    flagged = typed.select("*", *[cond.alias(f"_is_{name}") for name, cond in flags.items()])
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(f"_is_{name}")
    empty = F.array().cast("array<string>")
    reasons = F.concat(*[F.when(F.col(f"_is_{name}"), F.array(F.lit(name))).otherwise(empty)
                         for name in flags])
    return flagged.where(any_flag).select(
        *RAW_SALES_COLUMNS, reasons.alias("reasons"),
    )


def quarantine_rejects(sales_raw: DataFrame, path: str) -> None:
    """Write every rejected line with its reasons to a day-partitioned quarantine table.

    Each landing day of ``sales_raw`` is replaced, also one without rejects.
    """
    from meteomart.plans.layers import days_of, replace_days

    replace_days(sales_rejects(sales_raw), path, days_of(sales_raw, None))


def _reason_flags(units: str = "units_sold", amount: str = "sales_amount") -> dict[str, Column]:
    """Reject reasons as conditions over typed lines (``units`` and ``amount`` name the typed values)."""
    day, landed = F.col("sale_day"), F.col("date_key")
    return {
        "bad_sale_date": day.isNull(),
        "late_line": day.isNotNull() & (day != landed),
        "missing_store": F.coalesce(F.trim("store_id"), F.lit("")) == "",
        "bad_units": F.col(units).isNull(),
        "bad_amount": F.col(amount).isNull(),
    }


def sales_reject_counts(sales_raw: DataFrame) -> DataFrame:
    """Lines per (landing day, file, reason); a line with several reasons counts under each.

    One conditional count per reason in a single aggregation (partial
    aggregation map-side), then unpivoted; no per-line explode.
    """
    flags = _reason_flags()
    counts = clean_sales(sales_raw).groupBy("date_key", "file_name").agg(
        *[F.count(F.when(cond, True)).alias(name) for name, cond in flags.items()])
    long = counts.unpivot(["date_key", "file_name"], list(flags), "reason", "lines")
    return long.where(F.col("lines") > 0)


SALES_REJECT_COUNTS_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}),
r AS (
  SELECT date_key, file_name, 'bad_sale_date' AS reason FROM c WHERE sale_day IS NULL
  UNION ALL SELECT date_key, file_name, 'late_line' FROM c WHERE sale_day IS NOT NULL AND sale_day <> date_key
  UNION ALL SELECT date_key, file_name, 'missing_store' FROM c WHERE coalesce(trim(store_id), '') = ''
  UNION ALL SELECT date_key, file_name, 'bad_units' FROM c WHERE units_sold IS NULL
  UNION ALL SELECT date_key, file_name, 'bad_amount' FROM c WHERE sales_amount IS NULL)
SELECT date_key, file_name, reason, count(*) AS lines FROM r GROUP BY ALL
"""


# ---------------------------------------------------------------- profiles

def duplicate_sales_lines(sales_raw: DataFrame) -> DataFrame:
    """Distinct lines landed two or more times, identical in all nine columns.

    Lines are first counted by fingerprint, so that only those whose fingerprint
    comes again are sent and compared as a whole.
    """
    marked = sales_raw.withColumn("_fingerprint", F.xxhash64(*RAW_SALES_COLUMNS))
    again = checkpointed(marked.groupBy("_fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("_fingerprint"))
    return (
        marked.join(broadcast_if_small(again), "_fingerprint", "left_semi").groupBy(*RAW_SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_SALES_LINES_SQL = """
SELECT transaction_id, store_id, sale_date, product_id, product_name, units_sold, sales_amount,
       date_key, file_name, count(*) AS copies
FROM sales_raw GROUP BY ALL HAVING count(*) >= 2
"""


def late_sales_lines(sales_raw: DataFrame) -> DataFrame:
    """Lines that landed in a later day's file than their sale day."""
    clean = clean_sales(sales_raw)
    return (
        clean.where(F.col("sale_day") < F.col("date_key"))
        .groupBy("sale_day", "date_key")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("sale_day", "date_key",
                F.datediff("date_key", "sale_day").alias("lag_days"), "lines")
    )


LATE_SALES_LINES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL})
SELECT sale_day, date_key, CAST(date_key - sale_day AS INTEGER) AS lag_days, count(*) AS lines
FROM c WHERE sale_day < date_key GROUP BY ALL
"""


def distinct_sale_stores(sales_raw: DataFrame, store_master: DataFrame) -> DataFrame:
    """Distinct store ids as landed (exact text, null its own value) with line counts."""
    counts = sales_raw.groupBy("store_id").agg(F.count(F.lit(1)).alias("lines"))
    known = store_master.select("store_id").distinct().withColumn("_known", F.lit(True))
    return (
        counts.join(known, "store_id", "left")
        .select("store_id", "lines", F.coalesce("_known", F.lit(False)).alias("known"))
    )


DISTINCT_SALE_STORES_SQL = """
SELECT s.store_id, count(*) AS lines,
       coalesce(bool_or(m.store_id IS NOT NULL), false) AS known
FROM sales_raw s LEFT JOIN (SELECT DISTINCT store_id FROM store_master) m ON s.store_id = m.store_id
GROUP BY s.store_id
"""


def hourly_sales_profile(sales_raw: DataFrame) -> DataFrame:
    """Lines, units and revenue by ISO weekday and hour of the sale time."""
    t = typed_lines(sales_raw).where(F.col("sale_day").isNotNull())
    return (
        t.select(
            (F.weekday("sale_day") + 1).alias("weekday"),
            F.substring("sale_date", 10, 2).cast("int").alias("hour"),
            "units_sold", "sales_amount",
        )
        .groupBy("weekday", "hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("units_sold").cast("bigint").alias("units"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        )
    )


HOURLY_SALES_PROFILE_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL.replace("date_key, file_name", "date_key, file_name, sale_date AS sale_text")})
SELECT CAST(isodow(sale_day) AS INTEGER) AS weekday, CAST(substr(sale_text, 10, 2) AS INTEGER) AS hour,
       count(*) AS lines, CAST(sum(units_sold) AS BIGINT) AS units,
       CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(28,2)) AS revenue
FROM c WHERE sale_day IS NOT NULL GROUP BY ALL
"""


def approx_distinct_products_per_store(sales_raw: DataFrame) -> DataFrame:
    """Lines and distinct product ids per store.

    The product dimension is bounded (a few thousand ids), so collapsing lines
    to distinct (store, product) pairs with map-side partial aggregation costs
    about what a per-store sketch does, and the count is exact rather than
    estimated. Exactness also covers small stores, where a sketch's collisions
    would be visible.
    """
    pairs = (sales_raw.where(F.col("store_id").isNotNull()).groupBy("store_id", "product_id")
             .agg(F.count(F.lit(1)).alias("lines")))
    return pairs.groupBy("store_id").agg(F.sum("lines").alias("lines"),
                                         F.count("product_id").alias("approx_products"))


APPROX_DISTINCT_PRODUCTS_PER_STORE_SQL = """
SELECT store_id, count(*) AS lines, count(DISTINCT product_id) AS approx_products
FROM sales_raw WHERE store_id IS NOT NULL GROUP BY store_id
"""


# ---------------------------------------------------------------- products

def enrich_sales_products(sales_raw: DataFrame, product_master: DataFrame) -> DataFrame:
    """Left join every line to the product dimension on exact product id.

    The dimension is small (it does not grow with sales); after a size check
    it is broadcast, so the fact side is never shuffled.
    """
    products = product_master.select(
        "product_id",
        F.col("price").alias("unit_price"),
        "base_units",
        "category",
        F.col("name").alias("master_name"),
    )
    return sales_raw.join(broadcast_if_small(products), "product_id", "left").select(
        *RAW_SALES_COLUMNS, "unit_price", "base_units", "category", "master_name"
    )


ENRICH_SALES_PRODUCTS_SQL = """
SELECT s.transaction_id, s.store_id, s.sale_date, s.product_id, s.product_name, s.units_sold,
       s.sales_amount, s.date_key, s.file_name, p.price AS unit_price, p.base_units, p.category,
       p.name AS master_name
FROM sales_raw s LEFT JOIN product_master p ON s.product_id = p.product_id
"""


def sales_amount_mismatches(sales_raw: DataFrame, product_master: DataFrame) -> DataFrame:
    """Per day and product: lines checked against units x price, and how many differ."""
    clean = clean_sales(sales_raw).select("date_key", "product_id", "units_sold", "sales_amount")
    prices = product_master.select("product_id", "price")
    checked = (
        clean.join(broadcast_if_small(prices), "product_id", "inner")
        .where(F.col("units_sold").isNotNull() & F.col("sales_amount").isNotNull()
               & F.col("price").isNotNull())
        .withColumn("diff", F.abs(F.col("sales_amount") - P.line_amount("units_sold", "price")))
    )
    return checked.groupBy("date_key", "product_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("diff") != 0, True)).alias("mismatched"),
        F.max("diff").try_cast("decimal(18,2)").alias("max_abs_diff"),  # null beyond that type
    )


SALES_AMOUNT_MISMATCHES_SQL = f"""
WITH c AS ({CLEAN_SALES_SQL}),
k AS (SELECT c.date_key, c.product_id,
             abs(c.sales_amount - CAST(c.units_sold AS DECIMAL(18,0)) * p.price) AS diff
      FROM c JOIN product_master p ON c.product_id = p.product_id
      WHERE c.units_sold IS NOT NULL AND c.sales_amount IS NOT NULL AND p.price IS NOT NULL)
SELECT date_key, product_id, count(*) AS checked, count(*) FILTER (WHERE diff <> 0) AS mismatched,
       CAST(max(diff) AS DECIMAL(18,2)) AS max_abs_diff
FROM k GROUP BY ALL
"""


# ---------------------------------------------------------------- ordering

RENUMBER_ORDER = ["sale_date", "store_id", "product_id", "product_name", "units_sold",
                  "sales_amount", "transaction_id"]


def renumber_transactions(sales_raw: DataFrame) -> DataFrame:
    """New ids 'TRX' + running number restarting at 1 in every landed file.

    Numbering is distributed: lines are range-partitioned on (file, order),
    so one huge file is spread over many tasks instead of one window.
    """
    numbered = dense_positions(
        sales_raw.select("file_name", "date_key", *RENUMBER_ORDER),
        order_cols=RENUMBER_ORDER,
        group_cols=["file_name"],
        position_col="position",
    )
    return numbered.select(
        "file_name",
        transaction_id(F.col("position")).alias("new_id"),
        "date_key",
        "transaction_id",
    )


RENUMBER_TRANSACTIONS_SQL = """
SELECT file_name,
       'TRX' || lpad(CAST(row_number() OVER (PARTITION BY file_name ORDER BY
            sale_date ASC NULLS FIRST, store_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
            product_name ASC NULLS FIRST, units_sold ASC NULLS FIRST, sales_amount ASC NULLS FIRST,
            transaction_id ASC NULLS FIRST) AS VARCHAR), 7, '0') AS new_id,
       date_key, transaction_id
FROM sales_raw
"""

PREVIEW_ORDER = ["date_key", "file_name", "transaction_id", "store_id", "sale_date",
                 "product_id", "product_name", "units_sold", "sales_amount"]


def preview_sales(sales_raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines in a repeatable total order (a distributed top-k)."""
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = sales_raw.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *RAW_SALES_COLUMNS
    )


PREVIEW_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date_key NULLS FIRST, file_name NULLS FIRST,
         transaction_id NULLS FIRST, store_id NULLS FIRST, sale_date NULLS FIRST,
         product_id NULLS FIRST, product_name NULLS FIRST, units_sold NULLS FIRST,
         sales_amount NULLS FIRST) AS INTEGER) AS position,
       transaction_id, store_id, sale_date, product_id, product_name, units_sold, sales_amount,
       date_key, file_name
FROM sales_raw
ORDER BY position LIMIT 5
"""


# ---------------------------------------------------------------- entry points

def run_clean_sales(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return clean_sales(read_table(spark, root, "sales_raw"))


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Lines per (landing day, file, reason) from a quarantine table (rejected lines only)."""
    return (quarantine.select("date_key", "file_name", F.explode("reasons").alias("reason"))
            .groupBy("date_key", "file_name", "reason").agg(F.count(F.lit(1)).alias("lines")))


def run_sales_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine rejected lines in a fresh shared folder, then count them per file and reason.

    The landed lines are read once; the counts come from the (much smaller)
    quarantine table just written.
    """
    use_utc(spark)
    path = scratch_path(spark, "sales_quarantine")
    sales_raw = read_table(spark, root, "sales_raw")
    quarantine_rejects(sales_raw, path)
    rejects = spark.read.schema(sales_rejects(sales_raw).schema).parquet(path)
    return quarantine_counts(rejects).select("date_key", "file_name", "reason", "lines")


def run_duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_sales_lines(read_table(spark, root, "sales_raw"))


def run_late_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return late_sales_lines(read_table(spark, root, "sales_raw"))


def run_distinct_sale_stores(spark: SparkSession, root: str) -> DataFrame:
    return distinct_sale_stores(read_table(spark, root, "sales_raw"),
                                read_table(spark, root, "store_master"))


def run_hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return hourly_sales_profile(read_table(spark, root, "sales_raw"))


def run_approx_distinct_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_products_per_store(read_table(spark, root, "sales_raw"))


def run_enrich_sales_products(spark: SparkSession, root: str) -> DataFrame:
    return enrich_sales_products(read_table(spark, root, "sales_raw"),
                                 read_table(spark, root, "product_master"))


def run_sales_amount_mismatches(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return sales_amount_mismatches(read_table(spark, root, "sales_raw"),
                                   read_table(spark, root, "product_master"))


def run_renumber_transactions(spark: SparkSession, root: str) -> DataFrame:
    return renumber_transactions(read_table(spark, root, "sales_raw"))


def run_preview_sales(spark: SparkSession, root: str) -> DataFrame:
    return preview_sales(read_table(spark, root, "sales_raw"))
