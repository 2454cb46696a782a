"""Arrivals mart: code book parsing, cleaning and reports."""

import pytest
from pyspark.sql import Row

from starloom.plans import arrivals as A
from tests.oracle import assert_same

CASES = [
    (A.run_code_label_parse, A.CODE_LABEL_PARSE_SQL),
    (A.run_fact_arrivals, A.FACT_ARRIVALS_SQL),
    (A.run_arrivals_by_state_visa, A.ARRIVALS_BY_STATE_VISA_SQL),
    (A.run_arrivals_by_month_visa, A.ARRIVALS_BY_MONTH_VISA_SQL),
    (A.run_dim_demographics, A.DIM_DEMOGRAPHICS_SQL),
    (A.run_dim_temperatures, A.DIM_TEMPERATURES_SQL),
    (A.run_city_match_ci, A.CITY_MATCH_CI_SQL),
    (A.run_arrivals_mart_build, A.FACT_ARRIVALS_SQL),
    (A.run_arrivals_by_state_temperature, A.ARRIVALS_BY_STATE_TEMPERATURE_SQL),
    (A.run_arrivals_by_state_demographics, A.ARRIVALS_BY_STATE_DEMOGRAPHICS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    if which == "odd" and run is A.run_dim_temperatures:
        pytest.skip("the odd tables repeat readings of one month with different values; any may be chosen")
    source = request.getfixturevalue(which)
    assert_same(run(spark, source), sql, source)


def _book(spark, lines):
    return spark.createDataFrame([Row(line_no=i + 1, line=t) for i, t in enumerate(lines)])


def test_code_book_quirks(spark):
    # A made-up code book: sections 0-2 are headers, 3 countries, 7 states.
    lines = ["/* head */", "", "a", "", "b", "", "value cntry", "   101 =  'ELBRI = FORMER ELB'",
             "   123 =  'GRAVI'S ISLES' ;", "", "ports", "", "x", "", "modes", "", "\t'TX'='TEXAS'",
             "\t'DC'='DIST. OF COLUMBIA'", "\t'NC'='N. CAROLINA'", "\t'99'='OTHER OR UNKNOWN' ;"]
    codes = {(r.section, r.code): (r.code_int, r.label) for r in A.code_tables(_book(spark, lines)).collect()}
    assert codes[("countries", "101")] == (101, "ELBRI = FORMER ELB")
    assert codes[("countries", "123")] == (123, "GRAVI'S ISLES")
    assert codes[("states", "99")] == (None, "OTHER OR UNKNOWN") or codes[("states", "99")] == (99, "OTHER OR UNKNOWN")
    pop = spark.createDataFrame(
        [("North Carolina", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 10.0, None)],
        "Location string, White double, Black double, Hispanic double, Asian double, "
        "American_Indian_Alaska_Native double, Native_Hawaiian_Other_Pacific_Islander double, "
        "Multiple_Races double, Total double, Footnotes string")
    states = {r.state_code: r for r in A.dim_states(A.code_tables(_book(spark, lines)), pop).collect()}
    assert states["DC"].state == "District of Columbia"
    assert states["NC"].state == "North Carolina" and states["NC"].white == 0.0 and states["NC"].total == 10.0
    assert states["TX"].state == "Texas" and states["TX"].total is None


def test_one_code_table_per_section(spark, tmp_path):
    codes = spark.createDataFrame([("visa", "1", 1, "Business"), ("visa", "2", 2, "Pleasure"), ("states", "TX", None, "TEXAS")],
                                  "section string, code string, code_int int, label string")
    for _ in range(2):  # a second load replaces the first
        assert sorted(map(tuple, A.write_code_tables(codes, str(tmp_path)).collect()), key=str) \
            == sorted(map(tuple, codes.collect()), key=str)
    newest = max(tmp_path.iterdir())
    assert {p.name for p in newest.iterdir() if p.is_dir()} == {"section=visa", "section=states"}


def test_port_split_rules(spark):
    # Made-up port labels covering each split rule.
    lines = ["h", "", "a", "", "b", "", "c", "", "ports",
             "\t'AAA'\t=\t'KESTIN, TX'", "\t'BBB'\t=\t'PLACE, TX (BPS)'", "\t'CCC'\t=\t'HARBOR, TXLAND'",
             "\t'DDD'\t=\t'LONE'", "\t'EEE'\t=\t'A, B, CANADA   '", "", "m5", "", "m6", "", "states", "\t'TX'='TEXAS'"]
    got = {r.port_code: (r.place, r.state, r.country) for r in A.port_place_split(A.code_tables(_book(spark, lines))).collect()}
    assert got == {"AAA": ("KESTIN", "TX", "US"), "BBB": ("PLACE", "TX", "US"), "CCC": ("HARBOR", None, "TXLAND"),
                   "DDD": ("LONE", None, None), "EEE": ("A, B", None, "CANADA")}


def test_per_capita_uses_cleaned_states(spark, sf01):
    rows = A.run_arrivals_per_capita(spark, sf01).collect()
    assert rows and all(r.per_capita == round(r.arrivals / r.total, 4) for r in rows)
    names = {r.state for r in A.run_dim_states(spark, sf01).collect()}
    assert {r.state for r in rows} <= names


def test_missing_profile_shares(spark, sf01):
    prof = {r.column: r for r in A.run_missing_profile(spark, sf01).collect()}
    assert set(prof) == set(spark.read.parquet(f"{sf01}/arrival_records.parquet").columns)
    assert prof["cicid"].missing_share == 0.0 and prof["cicid"].unknown_share is None
    assert prof["i94addr"].unknown_share > 0


def test_city_climate_averages_stations_sharing_a_name(spark):
    # Made-up readings: two stations named Springfield, one abroad, one city without readings.
    import datetime
    temps = spark.createDataFrame([
        (datetime.date(2013, 1, 1), 2.0, 0.1, "Springfield", "United States", "1N", "1W"),
        (datetime.date(2012, 1, 1), 4.0, 0.1, "Springfield", "United States", "1N", "1W"),
        (datetime.date(2013, 1, 1), 10.0, 0.1, "SPRINGFIELD", "United States", "2N", "2W"),
        (datetime.date(2013, 1, 1), 50.0, 0.1, "Springfield", "Elsewhere", "3N", "3W"),
    ], "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string, "
       "Latitude string, Longitude string")
    demo = spark.createDataFrame([
        ("springfield", "IL", 30.0, 100, 10.0, "White", 60),
        ("springfield", "IL", 30.0, 100, 10.0, "Asian", 40),
        ("Nowhere", "IL", 40.0, 50, 5.0, "White", 50),
    ], "City string, State_Code string, Median_Age double, Total_Population bigint, Foreign_born double, "
       "Race string, Count bigint")
    rows = A.city_climate(demo, temps).collect()
    # Station 1: mean(2, 4) = 3; station 2: 10; the name's January value is their mean.
    assert [(r.state_code, r.city, r.month, r.temperature) for r in rows] == [("IL", "springfield", 1, 6.5)]
