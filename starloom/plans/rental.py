"""Sales mart over normalized order tables, modelled as a rental business.

A *payment* is a line item with its order; its amount is the discounted
extended price, its date the order date.  The customer is the order's
customer, the movie is the line's part (title ``p_name``), the store the
line's supplier, and a customer's city is the name of its nation.

The same revenue questions are answered straight from the normalized tables
and from a star (date, customer, movie and store dimensions around a sales
fact); both must agree.  Nations and regions are tiny fixed tables and are
broadcast; every other join is left to Spark's size checks and adaptive
execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import date_key
from starloom.operators import ordering
from starloom.operators.quality import check_foreign_key, gate, union_checks
from starloom.session import new_run_dir
from starloom.sources.tables import read_table


def _t(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, source, n) for n in names]


def payments(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame,
             nation: DataFrame) -> DataFrame:
    """One row per line item with a complete order, part, customer and nation
    chain: payment date, customer, movie, store, title, city and amount."""
    joined = (
        lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_extendedprice", "l_discount")
        .join(orders.select("o_orderkey", "o_custkey", "o_orderdate"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(part.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
        .join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
        .join(F.broadcast(nation.select("n_nationkey", "n_name")), F.col("c_nationkey") == F.col("n_nationkey"))
    )
    return joined.select(
        F.col("o_orderdate").alias("payment_date"), F.col("o_custkey").alias("customer_key"),
        F.col("l_partkey").alias("movie_key"), F.col("l_suppkey").alias("store_key"),
        F.col("p_name").alias("title"), F.col("n_name").alias("city"),
        (F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount"))).alias("amount"),
    )


PAYMENTS_CTE = """pay AS (
  SELECT o_orderdate AS payment_date, o_custkey AS customer_key, l_partkey AS movie_key, l_suppkey AS store_key,
         p_name AS title, n_name AS city, l_extendedprice * (1 - l_discount) AS amount
  FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
       JOIN customer ON c_custkey = o_custkey JOIN nation ON n_nationkey = c_nationkey)"""


def _payments(spark, source):
    return payments(*_t(spark, source, "lineitem", "orders", "part", "customer", "nation"))


def _top(df: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    return ordering.top_k(df, [F.col(measure).desc(), F.col(key).asc_nulls_last()], k).select("rank", key, measure)


def top_movies(pay: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest revenue (parts sharing a title merge)."""
    return _top(pay.groupBy("title").agg(F.sum("amount").alias("revenue")), "title", "revenue", k)


TOP_MOVIES_SQL = f"""WITH {PAYMENTS_CTE}, r AS (SELECT title, sum(amount) AS revenue FROM pay GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title) AS INT) AS rank, title, revenue
FROM r ORDER BY revenue DESC, title LIMIT 10"""


def top_cities(pay: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer cities with the highest revenue."""
    return _top(pay.groupBy("city").agg(F.sum("amount").alias("revenue")), "city", "revenue", k)


TOP_CITIES_SQL = f"""WITH {PAYMENTS_CTE}, r AS (SELECT city, sum(amount) AS revenue FROM pay GROUP BY city)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city) AS INT) AS rank, city, revenue
FROM r ORDER BY revenue DESC, city LIMIT 10"""


def top_districts(customer: DataFrame, supplier: DataFrame, nation: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts (nation names) holding the most customer and
    supplier addresses.  Each side is counted per nation key before the
    union, so only one row per nation and side reaches the join."""
    per_nation = (customer.groupBy(F.col("c_nationkey").alias("nk")).agg(F.count(F.lit(1)).alias("n"))
                  .unionByName(supplier.groupBy(F.col("s_nationkey").alias("nk")).agg(F.count(F.lit(1)).alias("n"))))
    named = per_nation.join(F.broadcast(nation), F.col("nk") == F.col("n_nationkey"))
    counts = named.groupBy(F.col("n_name").alias("district")).agg(F.sum("n").alias("addresses"))
    return _top(counts, "district", "addresses", k)


TOP_DISTRICTS_SQL = """WITH a AS (SELECT c_nationkey AS nk FROM customer UNION ALL SELECT s_nationkey FROM supplier),
r AS (SELECT n_name AS district, count(*) AS addresses FROM a JOIN nation ON n_nationkey = nk GROUP BY n_name)
SELECT CAST(row_number() OVER (ORDER BY addresses DESC, district) AS INT) AS rank, district, addresses
FROM r ORDER BY addresses DESC, district LIMIT 10"""


def revenue_by_month(pay: DataFrame) -> DataFrame:
    """Revenue per month number, all years merged, highest first.  Payments
    without a date belong to no month."""
    return (pay.where("payment_date IS NOT NULL").groupBy(F.month("payment_date").alias("month")).agg(F.sum("amount").alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("month")))


REVENUE_BY_MONTH_SQL = f"""WITH {PAYMENTS_CTE}
SELECT CAST(month(payment_date) AS INT) AS month, sum(amount) AS revenue FROM pay WHERE payment_date IS NOT NULL GROUP BY 1 ORDER BY 2 DESC"""


def revenue_cube_3nf(pay: DataFrame) -> DataFrame:
    """Revenue by title, month number and customer city from the normalized tables."""
    return pay.where("payment_date IS NOT NULL").groupBy("title", F.month("payment_date").alias("month"), "city").agg(F.sum("amount").alias("revenue"))


REVENUE_CUBE_SQL = f"""WITH {PAYMENTS_CTE}
SELECT title, CAST(month(payment_date) AS INT) AS month, city, sum(amount) AS revenue FROM pay
WHERE payment_date IS NOT NULL GROUP BY 1, 2, 3"""


def big_spenders(orders: DataFrame, customer: DataFrame, lineitem: DataFrame, part: DataFrame,
                 threshold: float = 450000) -> DataFrame:
    """Orders above ``threshold`` with their customer's name and every item
    that customer bought in any order (items join on the customer, so rows
    multiply).  The large orders are filtered first, and only customers
    that have one are kept on the item side before the big join."""
    big = (orders.where(F.col("o_totalprice") > threshold)
           .join(customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
           .select(F.col("o_orderkey").alias("order_key"), F.col("c_name").alias("customer_name"),
                   F.col("o_totalprice").alias("total_price"), F.col("o_custkey").alias("cust")))
    spenders = big.select(F.col("cust").alias("spender")).distinct()
    their_orders = (orders.select("o_orderkey", "o_custkey")
                    .join(spenders, F.col("o_custkey") == F.col("spender"), "left_semi"))
    items = (lineitem.select("l_orderkey", "l_partkey")
             .join(their_orders, F.col("l_orderkey") == F.col("o_orderkey"))
             .join(part.select("p_partkey", "p_name"), F.col("l_partkey") == F.col("p_partkey"))
             .select(F.col("o_custkey").alias("item_cust"), F.col("l_orderkey").alias("item_order_key"),
                     F.col("p_name").alias("item_name")))
    return big.join(items, F.col("cust") == F.col("item_cust")).select(
        "order_key", "customer_name", "total_price", "item_order_key", "item_name")


BIG_SPENDERS_SQL = """WITH big AS (
  SELECT o_orderkey AS order_key, c_name AS customer_name, o_totalprice AS total_price, o_custkey AS cust
  FROM orders JOIN customer ON c_custkey = o_custkey WHERE o_totalprice > 450000),
items AS (SELECT o_custkey AS cust, l_orderkey AS item_order_key, p_name AS item_name
          FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey)
SELECT order_key, customer_name, total_price, item_order_key, item_name FROM big JOIN items USING (cust)"""


def dim_customer(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """One row per customer with its city (nation name) and country (region
    name); a missing nation or region leaves NULLs."""
    return (customer.join(F.broadcast(nation), F.col("c_nationkey") == F.col("n_nationkey"), "left")
            .join(F.broadcast(region), F.col("n_regionkey") == F.col("r_regionkey"), "left")
            .select(F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("name"),
                    F.col("c_mktsegment").alias("segment"), F.col("n_name").alias("city"),
                    F.col("r_name").alias("country")))


RENTAL_DIM_CUSTOMER_SQL = """SELECT c_custkey AS customer_key, c_name AS name, c_mktsegment AS segment,
       n_name AS city, r_name AS country
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey"""


def dim_date(dates: DataFrame, column: str) -> DataFrame:
    """One row per distinct calendar date of ``column``: integer key, parts,
    ISO week, ISO weekday (1 Monday .. 7 Sunday) and a weekend flag."""
    d = dates.select(F.to_date(column).alias("date")).where(F.col("date").isNotNull()).distinct()
    wd = F.weekday("date") + 1
    return d.select(
        date_key("date").alias("date_key"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.dayofmonth("date").alias("day"), F.weekofyear("date").alias("week"),
        wd.alias("weekday"), (wd >= 6).alias("is_weekend"),
    )


DIM_DATE_SQL = """WITH d AS (SELECT DISTINCT CAST(o_orderdate AS DATE) AS date FROM orders WHERE o_orderdate IS NOT NULL)
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INT) AS date_key, date,
       CAST(year(date) AS INT) AS year, CAST(quarter(date) AS INT) AS quarter, CAST(month(date) AS INT) AS month,
       CAST(day(date) AS INT) AS day, CAST(weekofyear(date) AS INT) AS week, CAST(isodow(date) AS INT) AS weekday,
       isodow(date) >= 6 AS is_weekend FROM d"""


def lineitem_denormalize(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame,
                         region: DataFrame) -> DataFrame:
    """Line items followed through order, customer, nation and region into
    one wide table (inner joins)."""
    return (lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
            .join(customer, F.col("o_custkey") == F.col("c_custkey"))
            .join(F.broadcast(nation), F.col("c_nationkey") == F.col("n_nationkey"))
            .join(F.broadcast(region), F.col("n_regionkey") == F.col("r_regionkey"))
            .select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "o_orderdate",
                    "c_custkey", "c_name", "n_name", "r_name"))


LINEITEM_DENORMALIZE_SQL = """SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_extendedprice, o_orderdate,
       c_custkey, c_name, n_name, r_name
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
     JOIN nation ON n_nationkey = c_nationkey JOIN region ON r_regionkey = n_regionkey"""


# --------------------------------------------------------------------------- the star

STAR_TABLES = ("dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales")


def rental_star(lineitem, orders, customer, part, supplier, nation, region) -> dict[str, DataFrame]:
    """The sales star as DataFrames: four dimensions and the fact."""
    pay = payments(lineitem, orders, part, customer, nation)
    fact = pay.select(date_key("payment_date").alias("date_key"), "customer_key", "movie_key", "store_key",
                      F.col("amount").alias("sales_amount"))
    geo = (F.broadcast(nation).join(F.broadcast(region), F.col("n_regionkey") == F.col("r_regionkey"), "left")
           .select("n_nationkey", F.col("n_name").alias("city"), F.col("r_name").alias("country")))
    customers = (customer.join(geo, F.col("c_nationkey") == F.col("n_nationkey"), "left")
                 .select(F.col("c_custkey").alias("customer_key"), F.col("c_name").alias("name"), "city", "country"))
    movies = part.select(F.col("p_partkey").alias("movie_key"), F.col("p_name").alias("title"),
                         F.col("p_type").alias("type"), F.col("p_brand").alias("brand"))
    stores = (supplier.join(geo, F.col("s_nationkey") == F.col("n_nationkey"), "left")
              .select(F.col("s_suppkey").alias("store_key"), F.col("s_name").alias("name"), "city", "country"))
    return {"dim_date": dim_date(pay, "payment_date"), "dim_customer": customers, "dim_movie": movies,
            "dim_store": stores, "fact_sales": fact}


def star_checks(star: dict[str, DataFrame]) -> DataFrame:
    """Every fact key must have its dimension row."""
    fact = star["fact_sales"]
    return union_checks([
        check_foreign_key(fact, star["dim_date"], "date_key", "date_key", "fact_sales.date_key"),
        check_foreign_key(fact, star["dim_customer"], "customer_key", "customer_key", "fact_sales.customer_key"),
        check_foreign_key(fact, star["dim_movie"], "movie_key", "movie_key", "fact_sales.movie_key"),
        check_foreign_key(fact, star["dim_store"], "store_key", "store_key", "fact_sales.store_key"),
    ])


def build_rental_star(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Write the sales star under ``target``, check its foreign keys and
    return the written tables."""
    star = rental_star(*_t(spark, source, "lineitem", "orders", "customer", "part", "supplier", "nation", "region"))
    star["fact_sales"].write.mode("errorifexists").parquet(f"{target}/fact_sales")
    # The dates that occur are read from the stored fact instead of joining the payments again.
    sold = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    star["dim_date"] = dim_date(spark.read.parquet(f"{target}/fact_sales").select(sold.alias("date")), "date")
    for name in STAR_TABLES[:-1]:
        star[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    written = {name: spark.read.parquet(f"{target}/{name}") for name in STAR_TABLES}
    gate(star_checks(written))
    return written


def revenue_cube_star(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue by title, month and customer city from the star.

    Sales without a date belong to no month and are left out, as in the
    normalized form."""
    return (star["fact_sales"]
            .join(star["dim_date"].select("date_key", "month"), "date_key")
            .join(star["dim_movie"].select("movie_key", "title"), "movie_key", "left")
            .join(star["dim_customer"].select("customer_key", "city"), "customer_key", "left")
            .groupBy("title", "month", "city").agg(F.sum("sales_amount").alias("revenue")))


RENTAL_FACT_SQL = f"""WITH {PAYMENTS_CTE}
SELECT CAST(year(payment_date) * 10000 + month(payment_date) * 100 + day(payment_date) AS INT) AS date_key,
       customer_key, movie_key, store_key, amount AS sales_amount FROM pay"""


# --------------------------------------------------------------------------- job entry points

def run_top_movies(spark: SparkSession, source: str) -> DataFrame:
    return top_movies(_payments(spark, source))


def run_top_cities(spark: SparkSession, source: str) -> DataFrame:
    return top_cities(_payments(spark, source))


def run_top_districts(spark: SparkSession, source: str) -> DataFrame:
    return top_districts(*_t(spark, source, "customer", "supplier", "nation"))


def run_revenue_by_month(spark: SparkSession, source: str) -> DataFrame:
    return revenue_by_month(_payments(spark, source))


def run_revenue_cube_3nf(spark: SparkSession, source: str) -> DataFrame:
    return revenue_cube_3nf(_payments(spark, source))


def run_big_spenders(spark: SparkSession, source: str) -> DataFrame:
    return big_spenders(*_t(spark, source, "orders", "customer", "lineitem", "part"))


def run_rental_dim_customer(spark: SparkSession, source: str) -> DataFrame:
    return dim_customer(*_t(spark, source, "customer", "nation", "region"))


def run_dim_date(spark: SparkSession, source: str) -> DataFrame:
    return dim_date(read_table(spark, source, "orders"), "o_orderdate")


def run_lineitem_denormalize(spark: SparkSession, source: str) -> DataFrame:
    return lineitem_denormalize(*_t(spark, source, "lineitem", "orders", "customer", "nation", "region"))


def run_rental_star_build(spark: SparkSession, source: str) -> DataFrame:
    return build_rental_star(spark, source, new_run_dir(spark, "rental_star"))["fact_sales"]


def run_revenue_cube_star(spark: SparkSession, source: str) -> DataFrame:
    return revenue_cube_star(build_rental_star(spark, source, new_run_dir(spark, "rental_star")))
