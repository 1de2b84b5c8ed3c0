"""Decoding tick message text: price, event time, exchange, validity and quarantine reasons."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickwise.operators import messages as M

UTC = dt.timezone.utc
T0 = dt.datetime(2021, 11, 8, 9, 1, 0, tzinfo=UTC)

# Made-up tick messages covering well-formed and damaged fields.
CASES = [
    ("ALCUR.FR,E,10.5,09:01:00.000,08-11-2021", 10.5, T0, True),
    ("ALCUR.FR,E,10.5,09-01-00-000,08-11-2021,extra", 10.5, T0, True),
    ("ALCUR.FR,E,,09:01:00.000,08-11-2021", None, T0, True),
    ("ALCUR.FR,E,abc,09:01:00.000,08-11-2021", None, T0, True),
    ("ALCUR.FR,E,NaN,09:01:00.000,08-11-2021", None, T0, True),
    ("ALCUR.FR,E,Infinity,09:01:00.000,08-11-2021", None, T0, True),
    ("ALCUR.FR,E,n/a,09:01:00.000,08-11-2021", None, T0, True),
    ("ALCUR.FR,E, 12.50,09:01:00.000,08-11-2021", 12.5, T0, True),
    ("ALCUR.FR,E,1.2E3,09:01:00.000,08-11-2021", 1200.0, T0, True),
    ("ALCUR.FR,E,-3.10,09:01:00.000,08-11-2021", -3.1, T0, True),
    ("ALCUR.FR,E,1e999,09:01:00.000,08-11-2021", None, T0, True),
    ("ALCUR.FR,E,10.5,09:01:00.000,", 10.5, None, False),
    ("ALCUR.FR,E,10.5,09:01:00,08-11-2021", 10.5, None, False),
    ("ALCUR.FR,E,10.5,09:01:00.5,08-11-2021", 10.5, None, False),
    ("ALCUR.FR,E,10.5,09:01:00.000,2021-11-08", 10.5, None, False),
    ("ALCUR.FR,E,10.5,00:00:00.000,01-01-1970", 10.5, dt.datetime(1970, 1, 1, tzinfo=UTC), False),
    ("ALCUR.FR,E,10.5,09:01:00.000,31-02-2021", 10.5, None, False),
    ("ALCUR.FR,E,10.5,24:00:00.000,08-11-2021", 10.5, None, False),
    ("ALCUR.FR,E,10.5,09:01:00.000\r,08-11-2021", 10.5, None, False),
    ("ALCUR.FR,E,10.5", 10.5, None, False),
    ("", None, None, False),
]


def _messages(spark, values):
    rows = [(0, i, dt.datetime(2021, 11, 8, 10, 0, tzinfo=UTC), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, msg_key string, value string")


@pytest.mark.parametrize("tz", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_decoding_cases(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        decoded = M.decode(_messages(spark, [c[0] for c in CASES]))
        rows = decoded.select("offset", "price", F.unix_micros("event_time").alias("us")).orderBy("offset").collect()
        valid_offsets = {r.offset for r in M.keep_valid(decoded).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for row, (value, price, event_time, valid) in zip(rows, CASES):
        assert row.price == price, value
        want = int(event_time.timestamp()) * 1_000_000 if event_time is not None else None
        assert row.us == want, value
        assert (row.offset in valid_offsets) == valid, value


def test_exchange_from_symbol(spark):
    symbols = ["ALCUR.FR", "A.X.FR", "ABC.", "ABCIDX", "ABC.FR ", ".FR"]
    decoded = M.decode(_messages(spark, [f"{s},E,1,09:01:00.000,08-11-2021" for s in symbols])).orderBy("offset")
    got = [r.exchange for r in decoded.collect()]
    assert got == ["FR", "X", "UNKNOWN", None, "FR ", "FR"]


def test_quarantine_reasons_first_match(spark):
    # Made-up damaged messages, one per reason, then two usable ones.
    values = [
        "A.FR,E,1.0,09:01",  # four fields
        "A.FR,E,1.0, \t,08-11-2021",
        "A.FR,E,1.0,09:01:00.000, ",
        "A.FR,E,1.0,09:01:00.000,31-02-2021",
        "A.FR,E,1.0,00:00:00.000,01-01-1970",
        "A.FR,E,abc,09:01:00.000,08-11-2021",
        "A.FR,E,,09:01:00.000,08-11-2021",
        "A.FR,E,2.5,09:01:00.000,08-11-2021",
    ]
    q = M.quarantine(_messages(spark, values)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in q] == [
        (0, "too_few_fields"),
        (1, "blank_time"),
        (2, "blank_date"),
        (3, "bad_event_time"),
        (4, "bad_event_time"),
        (5, "bad_price"),
    ]


def test_copies_collapse_but_retries_stay(spark):
    value = "A.FR,E,1.0,09:01:00.000,08-11-2021"
    rows = [(0, 5, T0, None, value), (0, 5, T0, None, value), (1, 9, T0, "A.FR", value)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, msg_key string, value string")
    counted = {(r.partition, r.offset): r.copies for r in M.count_copies(df).collect()}
    assert counted == {(0, 5): 2, (1, 9): 1}
    assert M.distinct_records(df).count() == 2


def test_strict_decoding_fails_on_bad_records(spark):
    # Made-up messages: two decodable, then a short one and one with a word as price.
    ok = M.decode(_messages(spark, ["A.FR,E,1.5,09:01:00.000,08-11-2021", "A.FR,E,,09:01:00.000,08-11-2021"]), strict=True)
    assert ok.count() == 2
    for bad in ("A.FR,E,1.5", "A.FR,E,abc,09:01:00.000,08-11-2021"):
        with pytest.raises(Exception, match="undecodable tick message"):
            M.decode(_messages(spark, [bad]), strict=True).collect()
