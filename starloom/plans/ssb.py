"""Star-benchmark style queries over line items and orders.

A *lineorder* is a line item with its order: the order date as a date, the
discount in whole percent, the quantity, and the price in whole cents.
Revenue is kept as integer cents times percent, so sums are exact.

Date and discount conditions are written as ranges on the stored columns
as well, so they reach the Parquet scan as pushed filters; the exact
conditions on the derived values are applied after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.layout import write_layout
from starloom.session import new_run_dir
from starloom.sources.tables import read_table


def lineorder(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    lines = lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount")
    return lines.join(orders.select("o_orderkey", "o_custkey", "o_orderdate"),
                      F.col("l_orderkey") == F.col("o_orderkey")).select(
        "l_orderkey", F.col("o_custkey").alias("custkey"), F.col("l_partkey").alias("partkey"),
        F.col("l_suppkey").alias("suppkey"), F.to_date("o_orderdate").alias("orderdate"),
        F.round(F.col("l_discount") * 100).cast("int").alias("discount"), F.col("l_quantity").alias("quantity"),
        F.round(F.col("l_extendedprice") * 100).cast("bigint").alias("price"),
    )


LINEORDER_CTE = """lo AS (
  SELECT l_orderkey, o_custkey AS custkey, l_partkey AS partkey, l_suppkey AS suppkey,
         CAST(o_orderdate AS DATE) AS orderdate, CAST(round(l_discount * 100) AS INT) AS discount,
         l_quantity AS quantity, CAST(round(l_extendedprice * 100) AS BIGINT) AS price
  FROM lineitem JOIN orders ON o_orderkey = l_orderkey)"""


def _orders_between(orders: DataFrame, start: str, end: str) -> DataFrame:
    return orders.where((F.col("o_orderdate") >= F.lit(start).cast("timestamp_ntz"))
                        & (F.col("o_orderdate") < F.lit(end).cast("timestamp_ntz")))


def ssb_one_dim(lineitem: DataFrame, orders: DataFrame, year: int = 1997, discount=(1, 3),
                max_quantity: float = 24) -> DataFrame:
    """Discounted revenue for one year, a discount band and small quantities."""
    lo_disc, hi_disc = discount
    lines = lineitem.where((F.col("l_quantity") < max_quantity)
                           & (F.col("l_discount") >= (lo_disc - 0.5) / 100 - 1e-9)
                           & (F.col("l_discount") <= (hi_disc + 0.5) / 100 + 1e-9))
    lo = lineorder(lines, _orders_between(orders, f"{year}-01-01", f"{year + 1}-01-01"))
    lo = lo.where((F.year("orderdate") == year) & F.col("discount").between(lo_disc, hi_disc)
                  & (F.col("quantity") < max_quantity))
    return lo.agg(F.sum(F.col("price") * F.col("discount")).cast("bigint").alias("revenue"))


SSB_ONE_DIM_SQL = f"""WITH {LINEORDER_CTE}
SELECT CAST(sum(price * discount) AS BIGINT) AS revenue FROM lo
WHERE year(orderdate) = 1997 AND discount BETWEEN 1 AND 3 AND quantity < 24"""


def ssb_two_dim(lineitem, orders, part, supplier, nation, region, category: str = "ECONOMY",
                region_name: str = "AMERICA") -> DataFrame:
    """Revenue by order year and brand for one part category and one
    supplier region."""
    parts = part.where(F.col("p_type") == category).select("p_partkey", "p_brand")
    regions = region.where(F.col("r_name") == region_name)
    nations = F.broadcast(nation.join(F.broadcast(regions), F.col("n_regionkey") == F.col("r_regionkey"))
                          .select("n_nationkey"))
    suppliers = supplier.join(nations, F.col("s_nationkey") == F.col("n_nationkey"), "left_semi").select("s_suppkey")
    lo = (lineorder(lineitem, orders)
          .join(parts, F.col("partkey") == F.col("p_partkey"))
          .join(suppliers, F.col("suppkey") == F.col("s_suppkey")))
    return lo.groupBy(F.year("orderdate").alias("year"), F.col("p_brand").alias("brand")).agg(
        F.sum(F.col("price") * (F.lit(100) - F.col("discount"))).cast("bigint").alias("revenue"))


SSB_TWO_DIM_SQL = f"""WITH {LINEORDER_CTE}
SELECT CAST(year(orderdate) AS INT) AS year, p_brand AS brand, CAST(sum(price * (100 - discount)) AS BIGINT) AS revenue
FROM lo JOIN part ON p_partkey = partkey JOIN supplier ON s_suppkey = suppkey
     JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey
WHERE p_type = 'ECONOMY' AND r_name = 'AMERICA' GROUP BY 1, 2"""


def ssb_drill(lineitem, orders, customer, supplier, nation, cities=("NATION_1", "NATION_5"), year: int = 1997,
              month: int = 12) -> DataFrame:
    """Revenue between customers and suppliers of two cities in one month,
    by customer city, supplier city and year."""
    start = f"{year}-{month:02d}-01"
    end = f"{year + (month == 12)}-{month % 12 + 1:02d}-01"
    named = F.broadcast(nation.where(F.col("n_name").isin(*cities)).select("n_nationkey", "n_name"))
    cust = customer.join(named, F.col("c_nationkey") == F.col("n_nationkey")).select(
        "c_custkey", F.col("n_name").alias("customer_city"))
    supp = supplier.join(named, F.col("s_nationkey") == F.col("n_nationkey")).select(
        "s_suppkey", F.col("n_name").alias("supplier_city"))
    lo = lineorder(lineitem, _orders_between(orders, start, end))
    lo = lo.where((F.year("orderdate") == year) & (F.month("orderdate") == month))
    joined = lo.join(cust, F.col("custkey") == F.col("c_custkey")).join(supp, F.col("suppkey") == F.col("s_suppkey"))
    return (joined.groupBy("customer_city", "supplier_city", F.year("orderdate").alias("year"))
            .agg(F.sum(F.col("price") * (F.lit(100) - F.col("discount"))).cast("bigint").alias("revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("revenue").desc()))


SSB_DRILL_SQL = f"""WITH {LINEORDER_CTE}
SELECT cn.n_name AS customer_city, sn.n_name AS supplier_city, CAST(year(orderdate) AS INT) AS year,
       CAST(sum(price * (100 - discount)) AS BIGINT) AS revenue
FROM lo JOIN customer ON c_custkey = custkey JOIN nation cn ON cn.n_nationkey = c_nationkey
     JOIN supplier ON s_suppkey = suppkey JOIN nation sn ON sn.n_nationkey = s_nationkey
WHERE cn.n_name IN ('NATION_1', 'NATION_5') AND sn.n_name IN ('NATION_1', 'NATION_5')
  AND year(orderdate) = 1997 AND month(orderdate) = 12
GROUP BY 1, 2, 3 ORDER BY year, revenue DESC"""


def revenue_per_day_by_part(lo: DataFrame, part: DataFrame) -> DataFrame:
    """Price times discount per order date over line orders joined to their part."""
    joined = lo.join(part.select("p_partkey"), F.col("partkey") == F.col("p_partkey"))
    return (joined.groupBy("orderdate").agg(F.sum(F.col("price") * F.col("discount")).cast("bigint").alias("revenue"))
            .orderBy("orderdate"))


def ssb_colocated(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """``revenue_per_day_by_part`` over the plain tables: both joins shuffle
    (or broadcast, when Spark's size check allows)."""
    return revenue_per_day_by_part(lineorder(lineitem, orders), part)


def colocated_layout(lineitem: DataFrame, orders: DataFrame, part: DataFrame, target: str,
                     buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the line orders and the part keys bucketed on the part key (same
    bucket count), the line orders sorted by order date within each bucket.

    Joining the two bucketed tables on the part key then needs no exchange on
    either side: each task reads one bucket of both.  The layout is written
    once and serves every later query that joins on the part key.
    """
    lo = write_layout(lineorder(lineitem, orders), f"{target}/lineorder", style="key", dist_key="partkey",
                      sort_key="orderdate", buckets=buckets)
    parts = write_layout(part.select("p_partkey"), f"{target}/part", style="key", dist_key="p_partkey",
                         buckets=buckets)
    return {"lineorder": lo, "part": parts}


SSB_COLOCATED_SQL = f"""WITH {LINEORDER_CTE}
SELECT orderdate, CAST(sum(price * discount) AS BIGINT) AS revenue FROM lo JOIN part ON p_partkey = partkey
GROUP BY orderdate ORDER BY orderdate"""


def _t(spark, source, *names):
    return [read_table(spark, source, n) for n in names]


def run_ssb_one_dim(spark: SparkSession, source: str) -> DataFrame:
    return ssb_one_dim(*_t(spark, source, "lineitem", "orders"))


def run_ssb_two_dim(spark: SparkSession, source: str) -> DataFrame:
    return ssb_two_dim(*_t(spark, source, "lineitem", "orders", "part", "supplier", "nation", "region"))


def run_ssb_drill(spark: SparkSession, source: str) -> DataFrame:
    return ssb_drill(*_t(spark, source, "lineitem", "orders", "customer", "supplier", "nation"))


def run_ssb_colocated(spark: SparkSession, source: str) -> DataFrame:
    layout = colocated_layout(*_t(spark, source, "lineitem", "orders", "part"), new_run_dir(spark, "ssb_layout"))
    return revenue_per_day_by_part(layout["lineorder"], layout["part"])
