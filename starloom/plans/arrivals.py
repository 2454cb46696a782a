"""Travel-arrivals mart.

Inputs: coded arrival records (numbers stored as doubles, NaN for missing),
a code book held as one text line per row, state population groups, city
demographics by race, and monthly city temperatures.  The code book's
sections (counted from 0, split at empty lines) give the code tables:
3 countries, 4 ports, 6 travel modes, 7 states and 10 visa categories.

Code tables are bounded by the code book, not by the records, so they are
broadcast into the record joins; everything that grows with the records is
aggregated or joined by Spark's own strategy choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.scalars import clean_label
from starloom.functions.time import from_day_offset
from starloom.operators.clean import impute_median, nan_to_null, normalize_names
from starloom.operators.aggregates import pivot_wide
from starloom.operators.quality import (check_foreign_key, check_primary_key, gate, profile_missing,
                                        union_checks)
from starloom.operators.text import parse_code_book, split_place
from starloom.operators.windows import last_n_per_group
from starloom.session import new_run_dir, new_version
from starloom.sources.tables import read_table

# Code-book sections (counted from 0) and the code tables they define.
CODE_SECTIONS = {3: "countries", 4: "ports", 6: "travel_modes", 7: "states", 10: "visa"}

# Literal fixes applied, in order, after title-casing state names.
STATE_NAME_FIXES = [("N.", "North"), ("S.", "South"), ("W.", "West"), ("Dist. Of", "District of")]

# The race groups of the demographics table, as stored.
RACES = ["American Indian and Alaska Native", "Asian", "Black or African-American", "Hispanic or Latino", "White"]

POPULATION_COLUMNS = ["White", "Black", "Hispanic", "Asian", "American_Indian_Alaska_Native",
                      "Native_Hawaiian_Other_Pacific_Islander", "Multiple_Races", "Total"]


def code_tables(label_lines: DataFrame) -> DataFrame:
    """All code lines of the used sections: (section, code, code_int, label)."""
    return parse_code_book(label_lines, CODE_SECTIONS)


def write_code_tables(codes: DataFrame, target: str) -> DataFrame:
    """Write one code table per section, each to its own ``section=<name>``
    folder in a new version of ``target``, and read them back together."""
    target = new_version(target)
    codes.repartition("section").write.partitionBy("section").parquet(target)
    return codes.sparkSession.read.schema(codes.schema).parquet(target).select(*codes.columns)


def section(codes: DataFrame, name: str) -> DataFrame:
    return codes.where(F.col("section") == name)


CODE_BOOK_CTE = r"""cb AS (
  SELECT line_no, line, (SELECT count(*) FROM label_lines b WHERE trim(b.line, ' ' || chr(9)) = '' AND b.line_no < l.line_no) AS sec
  FROM label_lines l WHERE trim(line, ' ' || chr(9)) <> ''),
raw AS (SELECT sec, trim(split_part(line, '=', 1), ' ' || chr(9)) AS c0,
               trim(substr(line, strpos(line, '=') + 1), ' ' || chr(9)) AS l0 FROM cb WHERE strpos(line, '=') > 0),
s1 AS (SELECT sec, trim(regexp_replace(c0, ';$', ''), ' ' || chr(9)) AS c1, trim(regexp_replace(l0, ';$', ''), ' ' || chr(9)) AS l1 FROM raw),
codes AS (SELECT CASE sec WHEN 3 THEN 'countries' WHEN 4 THEN 'ports' WHEN 6 THEN 'travel_modes' WHEN 7 THEN 'states'
                          WHEN 10 THEN 'visa' END AS section,
                 trim(regexp_replace(c1, '^''(.*)''$', '\1', 's'), ' ' || chr(9)) AS code,
                 trim(regexp_replace(l1, '^''(.*)''$', '\1', 's'), ' ' || chr(9)) AS label
          FROM s1 WHERE sec IN (3, 4, 6, 7, 10))"""

CODE_LABEL_PARSE_SQL = f"""WITH {CODE_BOOK_CTE}
SELECT section, code, TRY_CAST(code AS INTEGER) AS code_int, label FROM codes"""


# --------------------------------------------------------------------------- records

def records(raw: DataFrame) -> DataFrame:
    """Arrival records: repeats of one ``cicid`` are identical copies and
    collapse to one; NaN becomes NULL."""
    return nan_to_null(raw.dropDuplicates(["cicid"]))


RECORDS_CTE = """rec AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY cicid) AS rn FROM arrival_records) WHERE rn = 1),
r AS (SELECT cicid, i94yr, i94mon, CASE WHEN lower(CAST(i94cit AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE i94cit END AS i94cit,
             CASE WHEN lower(CAST(i94res AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE i94res END AS i94res, i94port,
             CASE WHEN lower(CAST(arrdate AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE arrdate END AS arrdate,
             CASE WHEN lower(CAST(i94mode AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE i94mode END AS i94mode, i94addr,
             CASE WHEN lower(CAST(depdate AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE depdate END AS depdate,
             CASE WHEN lower(CAST(i94bir AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE i94bir END AS i94bir,
             CASE WHEN lower(CAST(i94visa AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE i94visa END AS i94visa, gender, airline FROM rec)"""


def fact_arrivals(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """The cleaned arrivals fact, one row per ``cicid``.

    State codes missing from the code book become '99' (NULL stays NULL);
    a missing travel mode becomes 9 (not reported); a missing age becomes
    the exact median of the present ages; day numbers become dates.
    """
    rec = records(raw)
    states = section(codes, "states").select(F.col("code").alias("__state"))
    rec = rec.join(F.broadcast(states), F.col("i94addr") == F.col("__state"), "left")
    addr = (F.when(F.col("i94addr").isNull(), F.lit(None).cast("string"))
            .when(F.col("__state").isNull(), F.lit("99")).otherwise(F.col("i94addr")))
    rec = impute_median(rec.withColumn("i94addr", addr).drop("__state"), "i94bir")
    return rec.select(
        F.col("cicid").cast("bigint").alias("cicid"), F.col("i94yr").cast("int").alias("i94yr"),
        F.col("i94mon").cast("int").alias("i94mon"), F.col("i94res").cast("int").alias("i94res"), "i94port",
        F.coalesce(F.col("i94mode"), F.lit(9.0)).cast("int").alias("i94mode"), "i94addr",
        from_day_offset("arrdate").alias("arrdate"), from_day_offset("depdate").alias("depdate"),
        F.col("i94bir").cast("double").alias("i94bir"), F.col("i94visa").cast("int").alias("i94visa"),
        "gender", "airline",
    )


FACT_ARRIVALS_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE},
st AS (SELECT code FROM codes WHERE section = 'states'),
med AS (SELECT median(i94bir) AS m FROM r)
SELECT CAST(cicid AS BIGINT) AS cicid, CAST(i94yr AS INT) AS i94yr, CAST(i94mon AS INT) AS i94mon,
       CAST(i94res AS INT) AS i94res, i94port, CAST(coalesce(i94mode, 9) AS INT) AS i94mode,
       CASE WHEN i94addr IS NULL THEN NULL WHEN i94addr IN (SELECT code FROM st) THEN i94addr ELSE '99' END AS i94addr,
       CAST(DATE '1960-01-01' + TRY_CAST(arrdate AS INT) AS DATE) AS arrdate,
       CAST(DATE '1960-01-01' + TRY_CAST(depdate AS INT) AS DATE) AS depdate,
       CAST(coalesce(i94bir, (SELECT m FROM med)) AS DOUBLE) AS i94bir, CAST(i94visa AS INT) AS i94visa, gender, airline
FROM r"""


def _valid_records(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Records with a known destination state (not '99') and visa category,
    with the state label and visa name attached."""
    rec = records(raw)
    states = section(codes, "states").where(F.col("code") != "99").select(
        F.col("code").alias("__st"), F.col("label").alias("state"))
    visa = section(codes, "visa").select(F.col("code_int").alias("__visa"), F.col("label").alias("visa_name"))
    return (rec.join(F.broadcast(states), F.col("i94addr") == F.col("__st"))
            .join(F.broadcast(visa), F.col("i94visa") == F.col("__visa").cast("double")))


def arrivals_by_state_visa(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Arrivals per destination state (code-book label) and visa category."""
    return (_valid_records(raw, codes).groupBy("state", "visa_name")
            .agg(F.count(F.lit(1)).alias("arrivals")))


ARRIVALS_BY_STATE_VISA_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE}
SELECT s.label AS state, v.label AS visa_name, count(*) AS arrivals
FROM r JOIN codes s ON s.section = 'states' AND s.code = r.i94addr AND s.code <> '99'
       JOIN codes v ON v.section = 'visa' AND TRY_CAST(v.code AS INTEGER) = r.i94visa
GROUP BY 1, 2"""


def arrivals_by_month_visa(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Arrivals per arrival month (its first day) and visa category."""
    rec = records(raw).where(F.col("arrdate").isNotNull())
    visa = section(codes, "visa").select(F.col("code_int").alias("__visa"), F.col("label").alias("visa_name"))
    rec = rec.join(F.broadcast(visa), F.col("i94visa") == F.col("__visa").cast("double"))
    month = F.trunc(from_day_offset("arrdate"), "month").alias("month")
    return rec.groupBy(month, "visa_name").agg(F.count(F.lit(1)).alias("arrivals"))


ARRIVALS_BY_MONTH_VISA_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE}
SELECT CAST(date_trunc('month', DATE '1960-01-01' + TRY_CAST(arrdate AS INT)) AS DATE) AS month, v.label AS visa_name,
       count(*) AS arrivals
FROM r JOIN codes v ON v.section = 'visa' AND TRY_CAST(v.code AS INTEGER) = r.i94visa
WHERE arrdate IS NOT NULL GROUP BY 1, 2"""


# --------------------------------------------------------------------------- dimensions

def dim_states(codes: DataFrame, population: DataFrame) -> DataFrame:
    """States of the code book with cleaned names, left-joined to their
    population groups (NULL counts filled with 0 before the join, so an
    unmatched state keeps NULLs)."""
    states = section(codes, "states").select(F.col("code").alias("state_code"),
                                              clean_label("label", STATE_NAME_FIXES).alias("state"))
    pop = population.drop("Footnotes").fillna(0, subset=POPULATION_COLUMNS)
    joined = states.join(F.broadcast(pop), F.col("state") == F.col("Location"), "left").drop("Location")
    return normalize_names(joined).select("state_code", "state", *[c.lower() for c in POPULATION_COLUMNS])


def arrivals_per_capita(raw: DataFrame, codes: DataFrame, population: DataFrame) -> DataFrame:
    """Arrivals per head of state population, rounded to 4 places."""
    states = dim_states(codes, population).where((F.col("state_code") != "99") & F.col("total").isNotNull()
                                                 & (F.col("total") != 0))
    rec = records(raw).select("i94addr")
    counts = rec.join(F.broadcast(states.select("state_code")), F.col("i94addr") == F.col("state_code")) \
        .groupBy("state_code").agg(F.count(F.lit(1)).alias("arrivals"))
    out = counts.join(F.broadcast(states.select("state_code", "state", "total")), "state_code")
    return out.select("state", "arrivals", "total", F.round(F.col("arrivals") / F.col("total"), 4).alias("per_capita"))


def port_place_split(codes: DataFrame, fixes: dict | None = None) -> DataFrame:
    """Ports of the code book split into place, state and country."""
    ports = section(codes, "ports").select(F.col("code").alias("port_code"), "label")
    states = section(codes, "states").select("code")
    return split_place(ports, "label", states, fixes).select("port_code", "place", "state", "country")


def dim_demographics(demo: DataFrame) -> DataFrame:
    """Distinct city totals joined to the city's mean count per race."""
    base = demo.select("City", "State_Code", "Total_Population", "Foreign_born").distinct()
    races = pivot_wide(demo, ["City", "State_Code"], "Race", "Count", RACES, fill=0)
    joined = base.join(races, ["City", "State_Code"])
    return normalize_names(joined).withColumns({
        c: F.col(c).cast("double") for c in ["american_indian_and_alaska_native", "asian",
                                             "black_or_african_american", "hispanic_or_latino", "white"]})


DIM_DEMOGRAPHICS_SQL = """WITH base AS (SELECT DISTINCT City, State_Code, Total_Population, Foreign_born FROM city_demographics),
r AS (SELECT City, State_Code,
        coalesce(avg(Count) FILTER (WHERE Race = 'American Indian and Alaska Native'), 0) AS a,
        coalesce(avg(Count) FILTER (WHERE Race = 'Asian'), 0) AS b,
        coalesce(avg(Count) FILTER (WHERE Race = 'Black or African-American'), 0) AS c,
        coalesce(avg(Count) FILTER (WHERE Race = 'Hispanic or Latino'), 0) AS d,
        coalesce(avg(Count) FILTER (WHERE Race = 'White'), 0) AS e
      FROM city_demographics GROUP BY City, State_Code)
SELECT base.City AS city, base.State_Code AS state_code, Total_Population AS total_population, Foreign_born AS foreign_born,
       CAST(a AS DOUBLE) AS american_indian_and_alaska_native, CAST(b AS DOUBLE) AS asian,
       CAST(c AS DOUBLE) AS black_or_african_american, CAST(d AS DOUBLE) AS hispanic_or_latino, CAST(e AS DOUBLE) AS white
FROM base JOIN r ON base.City = r.City AND base.State_Code = r.State_Code"""


def dim_temperatures(temps: DataFrame, n: int = 3) -> DataFrame:
    """Mean temperature per city and calendar month over the ``n`` latest
    readings; a NULL reading takes a slot but is not averaged."""
    keys = ["City", "Country", "Latitude", "Longitude"]
    rows = temps.distinct().dropna(subset=keys).withColumn("calendar_month", F.month("dt"))
    latest = last_n_per_group(rows, [*keys, "calendar_month"], [F.col("dt").desc()], n)
    return latest.groupBy(*keys, "calendar_month").agg(F.avg("AverageTemperature").alias("mean_temperature")) \
        .select(F.col("City").alias("city"), F.col("Country").alias("country"), F.col("Latitude").alias("latitude"),
                F.col("Longitude").alias("longitude"), "calendar_month", "mean_temperature")


DIM_TEMPERATURES_SQL = """WITH t AS (SELECT DISTINCT * FROM city_temperatures
                    WHERE City IS NOT NULL AND Country IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL),
k AS (SELECT *, CAST(month(dt) AS INT) AS calendar_month,
             row_number() OVER (PARTITION BY City, Country, Latitude, Longitude, month(dt) ORDER BY dt DESC) AS rn FROM t)
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude, calendar_month,
       avg(AverageTemperature) AS mean_temperature FROM k WHERE rn <= 3 GROUP BY 1, 2, 3, 4, 5"""


def city_match_ci(demo: DataFrame, temps: DataFrame) -> DataFrame:
    """For each demographic city, how many temperature cities share its name
    ignoring case.  The right side is counted per lower-cased name first,
    so the join emits one row per left city, never pairs."""
    left = demo.select(F.col("City").alias("city"), F.col("State_Code").alias("state_code")).distinct()
    right = (temps.where(F.col("City").isNotNull()).select("City", "Country", "Latitude", "Longitude").distinct()
             .groupBy(F.lower("City").alias("__name")).agg(F.count(F.lit(1)).alias("matches")))
    out = left.join(right, F.lower("city") == F.col("__name"), "left")
    return out.select("city", "state_code", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"))


CITY_MATCH_CI_SQL = """WITH l AS (SELECT DISTINCT City, State_Code FROM city_demographics),
r AS (SELECT lower(City) AS n, count(*) AS m FROM (SELECT DISTINCT City, Country, Latitude, Longitude FROM city_temperatures
      WHERE City IS NOT NULL) GROUP BY 1)
SELECT City AS city, State_Code AS state_code, CAST(coalesce(m, 0) AS BIGINT) AS matches FROM l LEFT JOIN r ON lower(City) = r.n"""


def missing_profile(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Share of missing values and of unknown codes in each raw column."""
    def text_codes(name: str) -> DataFrame:
        return section(codes, name).select("code")

    def number_codes(name: str) -> DataFrame:
        return section(codes, name).select(F.col("code_int").cast("double"))

    return profile_missing(raw, {
        "i94addr": text_codes("states"), "i94port": text_codes("ports"), "i94cit": number_codes("countries"),
        "i94res": number_codes("countries"), "i94mode": number_codes("travel_modes"), "i94visa": number_codes("visa"),
    })


# --------------------------------------------------------------------------- the mart

MART_TABLES = ("countries", "travel_modes", "visa", "states", "ports", "fact_arrivals", "demographics",
               "temperatures")


def build_arrivals_mart(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Load the arrivals mart under ``target``: five code tables, the fact and
    two side tables.  Each load is a new version that replaces the one before
    as a whole, so a rerun gives the same content.  Code-table keys must be unique and not NULL (the load fails
    otherwise); fact codes missing from their code tables are reported in
    the ``fact_code_report`` table.
    """
    raw = read_table(spark, source, "arrival_records")
    labels = read_table(spark, source, "label_lines")
    codes = code_tables(labels)
    tables = {
        "countries": section(codes, "countries").select(F.col("code_int").alias("code"), F.col("label").alias("country")),
        "travel_modes": section(codes, "travel_modes").select(F.col("code_int").alias("code"), F.col("label").alias("mode")),
        "visa": section(codes, "visa").select(F.col("code_int").alias("code"), F.col("label").alias("visa_name")),
        "states": dim_states(codes, read_table(spark, source, "state_population")),
        "ports": port_place_split(codes),
        "fact_arrivals": fact_arrivals(raw, codes),
        "demographics": dim_demographics(read_table(spark, source, "city_demographics")),
        "temperatures": dim_temperatures(read_table(spark, source, "city_temperatures")),
    }
    target = new_version(target)
    for name in MART_TABLES:
        tables[name].write.mode("errorifexists").parquet(f"{target}/{name}")
    written = {name: spark.read.parquet(f"{target}/{name}") for name in MART_TABLES}
    keys = {"countries": "code", "travel_modes": "code", "visa": "code", "states": "state_code", "ports": "port_code"}
    gate(union_checks([check_primary_key(written[t], t, [k]) for t, k in keys.items()]))
    fact = written["fact_arrivals"]
    report = union_checks([
        check_foreign_key(fact, written["countries"], "i94res", "code", "fact_arrivals.i94res"),
        check_foreign_key(fact, written["travel_modes"], "i94mode", "code", "fact_arrivals.i94mode"),
        check_foreign_key(fact, written["visa"], "i94visa", "code", "fact_arrivals.i94visa"),
        check_foreign_key(fact, written["states"], "i94addr", "state_code", "fact_arrivals.i94addr"),
        check_foreign_key(fact, written["ports"], "i94port", "port_code", "fact_arrivals.i94port"),
    ])
    report.write.mode("errorifexists").parquet(f"{target}/fact_code_report")
    written["fact_code_report"] = spark.read.parquet(f"{target}/fact_code_report")
    return written


# --------------------------------------------------------------------------- arrivals beside climate and demographics

def state_arrivals(raw: DataFrame, codes: DataFrame, by_month: bool = False) -> DataFrame:
    """Arrivals per destination state of the code book ('99' excluded),
    optionally per arrival month number (``i94mon``)."""
    states = section(codes, "states").where(F.col("code") != "99").select(
        F.col("code").alias("state_code"), F.col("label").alias("state"))
    rec = records(raw)
    keys = ["state_code", "state"]
    if by_month:
        rec = rec.where(F.col("i94mon").isNotNull()).withColumn("month", F.col("i94mon").cast("int"))
        keys.append("month")
    joined = rec.join(F.broadcast(states), F.col("i94addr") == F.col("state_code"))
    return joined.groupBy(*keys).agg(F.count(F.lit(1)).alias("arrivals"))


def city_climate(demo: DataFrame, temps: DataFrame, country: str = "United States", n: int = 3) -> DataFrame:
    """Mean temperature per demographic city and calendar month.

    Temperature cities of ``country`` are matched to demographic cities by
    name ignoring case.  Several weather stations can share a name, so the
    stations' monthly means are first averaged per lower-cased name: every
    city then gets at most one value per month and the join never emits
    pairs of stations.
    """
    climate = dim_temperatures(temps.where(F.col("Country") == country), n)
    by_name = climate.groupBy(F.lower("city").alias("__name"), "calendar_month").agg(
        F.avg("mean_temperature").alias("temperature"))
    cities = demo.select(F.col("City").alias("city"), F.col("State_Code").alias("state_code")).distinct()
    return cities.join(by_name, F.lower("city") == F.col("__name")).select(
        "state_code", "city", F.col("calendar_month").alias("month"), "temperature")


def arrivals_by_state_temperature(raw: DataFrame, codes: DataFrame, demo: DataFrame, temps: DataFrame) -> DataFrame:
    """Arrivals per destination state and arrival month beside the mean
    temperature of the state's cities in that calendar month (over the
    cities that have one) and the number of such cities."""
    climate = city_climate(demo, temps).groupBy("state_code", "month").agg(
        F.avg("temperature").alias("mean_temperature"), F.count(F.lit(1)).alias("cities"))
    out = state_arrivals(raw, codes, by_month=True).join(climate, ["state_code", "month"], "left")
    return out.select("state_code", "state", "month", "arrivals", "mean_temperature",
                      F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"))


def arrivals_by_state_demographics(raw: DataFrame, codes: DataFrame, demo: DataFrame) -> DataFrame:
    """Arrivals per destination state beside its demographic cities: their
    number, total population, foreign-born share and population-weighted
    median age (each share over the cities that report the value)."""
    cities = demo.select("City", "State_Code", "Total_Population", "Foreign_born", "Median_Age").distinct()
    pop = F.col("Total_Population").cast("double")
    profile = cities.groupBy(F.col("State_Code").alias("state_code")).agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("Total_Population").alias("city_population"),
        F.try_divide(F.sum("Foreign_born"), F.sum(F.when(F.col("Foreign_born").isNotNull(), pop))).alias(
            "foreign_born_share"),
        F.try_divide(F.sum(F.col("Median_Age") * pop), F.sum(F.when(F.col("Median_Age").isNotNull(), pop))).alias(
            "median_age"),
    )
    out = state_arrivals(raw, codes).join(profile, "state_code", "left")
    return out.select("state_code", "state", "arrivals", F.coalesce("cities", F.lit(0)).cast("bigint").alias("cities"),
                      "city_population", "foreign_born_share", "median_age")


STATE_ARRIVALS_CTE = """a AS (SELECT s.code AS state_code, s.label AS state, CAST(r.i94mon AS INT) AS month
      FROM r JOIN codes s ON s.section = 'states' AND s.code = r.i94addr AND s.code <> '99')"""

ARRIVALS_BY_STATE_TEMPERATURE_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE}, {STATE_ARRIVALS_CTE},
am AS (SELECT state_code, state, month, count(*) AS arrivals FROM a WHERE month IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT DISTINCT * FROM city_temperatures WHERE Country = 'United States' AND City IS NOT NULL
      AND Latitude IS NOT NULL AND Longitude IS NOT NULL),
k AS (SELECT *, CAST(month(dt) AS INT) AS calendar_month,
             row_number() OVER (PARTITION BY City, Country, Latitude, Longitude, month(dt) ORDER BY dt DESC) AS rn FROM t),
clim AS (SELECT City, Country, Latitude, Longitude, calendar_month, avg(AverageTemperature) AS mt
         FROM k WHERE rn <= 3 GROUP BY 1, 2, 3, 4, 5),
byname AS (SELECT lower(City) AS n, calendar_month, avg(mt) AS temperature FROM clim GROUP BY 1, 2),
cities AS (SELECT DISTINCT City, State_Code FROM city_demographics),
st AS (SELECT State_Code AS state_code, calendar_month AS month, avg(temperature) AS mean_temperature, count(*) AS cities
       FROM cities JOIN byname ON lower(City) = byname.n GROUP BY 1, 2)
SELECT am.state_code, state, am.month, arrivals, mean_temperature, CAST(coalesce(cities, 0) AS BIGINT) AS cities
FROM am LEFT JOIN st ON am.state_code = st.state_code AND am.month = st.month"""

ARRIVALS_BY_STATE_DEMOGRAPHICS_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE}, {STATE_ARRIVALS_CTE},
sa AS (SELECT state_code, state, count(*) AS arrivals FROM a GROUP BY 1, 2),
b AS (SELECT DISTINCT City, State_Code, Total_Population, Foreign_born, Median_Age FROM city_demographics),
d AS (SELECT State_Code AS state_code, count(*) AS cities, sum(Total_Population) AS city_population,
             sum(Foreign_born) / nullif(sum(CASE WHEN Foreign_born IS NOT NULL THEN CAST(Total_Population AS DOUBLE) END), 0)
               AS foreign_born_share,
             sum(Median_Age * Total_Population)
               / nullif(sum(CASE WHEN Median_Age IS NOT NULL THEN CAST(Total_Population AS DOUBLE) END), 0) AS median_age
      FROM b GROUP BY 1)
SELECT sa.state_code, state, arrivals, CAST(coalesce(cities, 0) AS BIGINT) AS cities, city_population,
       foreign_born_share, median_age
FROM sa LEFT JOIN d ON sa.state_code = d.state_code"""


def visitors_per_night(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Travellers staying in each state on each night, by visa category.

    Arrivals add to the count of a state and departures take from it, so a
    stay costs two rows however long it is; running totals of these sums give
    the visitors, and days without a change are filled in at the end.
    """
    states = section(codes, "states").where(F.col("code") != "99").select(F.col("code").alias("i94addr")).distinct()
    stays = records(raw).where("depdate > arrdate").join(F.broadcast(states), "i94addr")
    turns = stays.select("i94addr", F.col("i94visa").cast("int").alias("i94visa"), F.explode(F.array(
        F.struct(F.col("arrdate").cast("int").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("depdate").cast("int").alias("day"), F.lit(-1).alias("change")))).alias("t"))
    daily = turns.groupBy("i94addr", "i94visa", "t.day").agg(F.sum("t.change").alias("change"))
    order = Window.partitionBy("i94addr", "i94visa").orderBy("day")
    return daily.select("i94addr", "i94visa", "day", F.sum("change").over(order).alias("visitors"),
                        F.lead("day").over(order).alias("next")).where("visitors > 0") \
        .withColumn("night", F.explode(F.sequence("day", F.col("next") - 1))) \
        .select(from_day_offset("night").alias("night"), "i94addr", "i94visa", "visitors")


VISITORS_PER_NIGHT_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE},
s AS (SELECT i94addr, CAST(i94visa AS INT) AS i94visa, unnest(range(CAST(arrdate AS BIGINT), CAST(depdate AS BIGINT))) AS day
      FROM r WHERE depdate > arrdate AND i94addr <> '99' AND i94addr IN (SELECT code FROM codes WHERE section = 'states'))
SELECT CAST(DATE '1960-01-01' + CAST(day AS INT) AS DATE) AS night, i94addr, i94visa, count(*) AS visitors FROM s GROUP BY ALL"""


# --------------------------------------------------------------------------- job entry points

def run_visitors_per_night(spark: SparkSession, source: str) -> DataFrame:
    return visitors_per_night(read_table(spark, source, "arrival_records"), _codes(spark, source))


def arrivals_origin_demographics(raw: DataFrame, codes: DataFrame, demo: DataFrame) -> DataFrame:
    """For each country of residence, the foreign-born share and median age of
    the states its travellers go to, each arrival counting once.

    A state's figures come from its cities whose foreign-born number is known,
    weighted by population.  Arrivals are counted per country and state before
    they meet the states.
    """
    cities = nan_to_null(demo).groupBy("City", "State_Code", "Total_Population") \
        .agg(F.max("Foreign_born").alias("born"), F.max("Median_Age").alias("age")).where("born IS NOT NULL")
    people = F.sum("Total_Population")
    states = cities.groupBy("State_Code").agg((F.sum("born") / people).alias("share"),
                                              (F.sum(F.col("age") * F.col("Total_Population")) / people).alias("age"))
    pairs = records(raw).where("i94res IS NOT NULL").groupBy(F.col("i94res").cast("int").alias("country_code"), "i94addr") \
        .agg(F.count(F.lit(1)).alias("n"))
    countries = section(codes, "countries").groupBy("code_int").agg(F.min("label").alias("country"))
    found = pairs.join(states, F.col("i94addr") == F.col("State_Code")).groupBy("country_code").agg(
        F.sum("n").alias("arrivals"), (F.sum(F.col("n") * F.col("share")) / F.sum("n")).alias("foreign_born_share"),
        (F.sum(F.col("n") * F.col("age")) / F.sum("n")).alias("median_age"))
    return found.join(countries, F.col("country_code") == F.col("code_int"), "left") \
        .select("country_code", "country", "arrivals", "foreign_born_share", "median_age")


ARRIVALS_ORIGIN_DEMOGRAPHICS_SQL = f"""WITH {CODE_BOOK_CTE}, {RECORDS_CTE},
c AS (SELECT State_Code, Total_Population AS people, max(Foreign_born) FILTER (WHERE NOT isnan(Foreign_born)) AS born,
             max(Median_Age) FILTER (WHERE NOT isnan(Median_Age)) AS age FROM city_demographics GROUP BY City, State_Code, Total_Population),
s AS (SELECT State_Code, sum(born) / sum(people) AS share, sum(age * people) / sum(people) AS age FROM c WHERE born IS NOT NULL GROUP BY 1),
k AS (SELECT TRY_CAST(code AS INTEGER) AS code, min(label) AS country FROM codes WHERE section = 'countries' GROUP BY 1)
SELECT CAST(i94res AS INT) AS country_code, any_value(country) AS country, count(*) AS arrivals,
       avg(share) AS foreign_born_share, avg(age) AS median_age
FROM r JOIN s ON i94addr = State_Code LEFT JOIN k ON k.code = CAST(i94res AS INT) WHERE i94res IS NOT NULL GROUP BY 1"""


def run_arrivals_origin_demographics(spark: SparkSession, source: str) -> DataFrame:
    return arrivals_origin_demographics(read_table(spark, source, "arrival_records"), _codes(spark, source),
                                        read_table(spark, source, "city_demographics"))


def _codes(spark, source):
    return code_tables(read_table(spark, source, "label_lines"))


def run_code_label_parse(spark: SparkSession, source: str) -> DataFrame:
    return write_code_tables(_codes(spark, source), new_run_dir(spark, "code_tables"))


def run_port_place_split(spark: SparkSession, source: str) -> DataFrame:
    return port_place_split(_codes(spark, source))


def run_fact_arrivals(spark: SparkSession, source: str) -> DataFrame:
    return fact_arrivals(read_table(spark, source, "arrival_records"), _codes(spark, source))


def run_dim_states(spark: SparkSession, source: str) -> DataFrame:
    return dim_states(_codes(spark, source), read_table(spark, source, "state_population"))


def run_dim_demographics(spark: SparkSession, source: str) -> DataFrame:
    return dim_demographics(read_table(spark, source, "city_demographics"))


def run_dim_temperatures(spark: SparkSession, source: str) -> DataFrame:
    return dim_temperatures(read_table(spark, source, "city_temperatures"))


def run_arrivals_by_state_visa(spark: SparkSession, source: str) -> DataFrame:
    return arrivals_by_state_visa(read_table(spark, source, "arrival_records"), _codes(spark, source))


def run_arrivals_by_month_visa(spark: SparkSession, source: str) -> DataFrame:
    return arrivals_by_month_visa(read_table(spark, source, "arrival_records"), _codes(spark, source))


def run_arrivals_per_capita(spark: SparkSession, source: str) -> DataFrame:
    return arrivals_per_capita(read_table(spark, source, "arrival_records"), _codes(spark, source),
                               read_table(spark, source, "state_population"))


def run_missing_profile(spark: SparkSession, source: str) -> DataFrame:
    return missing_profile(read_table(spark, source, "arrival_records"), _codes(spark, source))


def run_city_match_ci(spark: SparkSession, source: str) -> DataFrame:
    return city_match_ci(read_table(spark, source, "city_demographics"), read_table(spark, source, "city_temperatures"))


def run_arrivals_mart_build(spark: SparkSession, source: str) -> DataFrame:
    return build_arrivals_mart(spark, source, new_run_dir(spark, "arrivals_mart"))["fact_arrivals"]


def run_arrivals_by_state_temperature(spark: SparkSession, source: str) -> DataFrame:
    return arrivals_by_state_temperature(read_table(spark, source, "arrival_records"), _codes(spark, source),
                                         read_table(spark, source, "city_demographics"),
                                         read_table(spark, source, "city_temperatures"))


def run_arrivals_by_state_demographics(spark: SparkSession, source: str) -> DataFrame:
    return arrivals_by_state_demographics(read_table(spark, source, "arrival_records"), _codes(spark, source),
                                          read_table(spark, source, "city_demographics"))
