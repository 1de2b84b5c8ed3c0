"""Quote-file lines to wide rows, tick fields and messages."""

from __future__ import annotations

from tickwise.plans import feed as FD


def _line(symbol="ALCUR.FR", price="10.5", time="09:01:00.000", date="08-11-2021", n=30):
    fields = [""] * n
    for pos, v in ((0, symbol), (1, "E"), (21, price), (23, time), (26, date)):
        if pos < n:
            fields[pos] = v
    return ",".join(fields)


def test_projection_and_messages(spark):
    # Made-up quote file: a header, good rows, damaged rows, a short line and an empty line.
    lines = [
        "﻿id,sec_type,...",
        _line(),
        _line(price=""),
        _line(date=""),
        _line(time=""),
        _line(time=" \t"),
        _line(time=" 09:01:00.000 "),
        _line(n=10),
        "",
        _line(n=27) + "\r",
    ]
    df = spark.createDataFrame([("q.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no bigint, line string")
    wide = {r.line_no: r.fields for r in FD.wide_rows(df).collect()}
    assert 1 not in wide and wide[9] == [""] and len(wide[2]) == 30
    msgs = {r.line_no: r.value for r in FD.feed_messages(df).collect()}
    assert msgs == {
        2: "ALCUR.FR,E,10.5,09:01:00.000,08-11-2021",
        3: "ALCUR.FR,E,,09:01:00.000,08-11-2021",
        4: "ALCUR.FR,E,10.5,09:01:00.000,",
        7: "ALCUR.FR,E,10.5, 09:01:00.000 ,08-11-2021",
        10: "ALCUR.FR,E,10.5,09:01:00.000,08-11-2021\r",
    }
    short = {r.line_no: r.n_fields for r in FD.short_lines(df).collect()}
    assert short == {8: 10, 9: 1}
