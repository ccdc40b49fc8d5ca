"""Price formats against labels worked out by hand, and time parsing against
SQL on generated strings: time-like texts with odd characters."""

from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricetide.functions import classify_price_format, clean_text, parse_money, parse_scrape_time

TIME_ALPHABET = "0123456789-: T."

time_texts = st.lists(st.one_of(
    st.text(TIME_ALPHABET, min_size=0, max_size=26),
    st.from_regex(r" ?20[0-9]{2}-[01][0-9]-[0-3][0-9]([ T][0-2][0-9]:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)? ?", fullmatch=True),
), min_size=1, max_size=40)


def _duck(sql: str, values):
    con = duckdb.connect()
    con.execute("CREATE TABLE t(i INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    return {r[0]: r[1:] for r in con.execute(sql).fetchall()}


# Texts made up for the test, with the label and amount that the rules give.
LABELLED = [
    ("3.99", "plain_price", "3.99"), ("$3.99", "plain_price", "3.99"), ("$1,249.99", "plain_price", "1249.99"),
    ("3,99", "plain_price", "399.00"), ("2.995", "plain_price", "3.00"), ("0.00", "plain_price", "0.00"),
    ("-1.00", "plain_price", "-1.00"), ("12345678.90", "plain_price", "12345678.90"), ("123456789.00", "other", None),
    ("2.99/lb", "unit_price", None), ("2.99/LB", "unit_price", None), ("$0.89/100g", "unit_price", None),
    ("1.00/kg", "unit_price", None), ("2/$5.00 g", "unit_price", None), ("g 1/2", "other", None),
    ("2/$5.00", "multi_buy", None), ("3 for $10.00", "multi_buy", None), ("FOR 5 avg", "multi_buy", None),
    ("$7.50 avg", "estimated", None), ("1.99 ea", "estimated", None), ("CLEARANCE", "estimated", None),
    ("call", "other", None), ("Price varies", "other", None), ("   ", "other", None), (None, "other", None),
]


def test_price_formats_and_amounts(spark):
    df = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(LABELLED)], "i int, v string")
    c = clean_text(df.v)
    got = {r.i: (r.label, r.amount) for r in df.select(
        "i", classify_price_format(c, parse_money(c)).alias("label"), parse_money(c).alias("amount")).collect()}
    for i, (text, label, amount) in enumerate(LABELLED):
        assert got[i] == (label, amount and Decimal(amount)), text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=time_texts)
def test_scrape_time_agrees(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string")
    got = {r.i: r.t for r in df.select("i", parse_scrape_time(df.v).alias("t")).collect()}
    expected = _duck(r"""
        SELECT i, CASE WHEN regexp_full_match(trim(v, ' '),
                        '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                       THEN TRY_CAST(trim(v, ' ') AS TIMESTAMP) END
        FROM t""", values)
    for i, v in enumerate(values):
        assert got[i] == expected[i][0], repr(v)
