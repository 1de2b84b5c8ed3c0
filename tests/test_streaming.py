"""Streams: watermark and late ticks, restart from a checkpoint, the final flush."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickwise.operators.bars import BAR_COLUMNS
from tickwise.streaming import jobs as J

UTC = dt.timezone.utc


def t(h, m, s=0, ms=0):
    return dt.datetime(2021, 11, 8, h, m, s, ms * 1000, tzinfo=UTC)


# One file per micro-batch: (symbol, event_time, price). Made-up ticks.
BATCHES = [
    [("A", t(9, 2), 10.0)],
    [("A", t(9, 6, 4, 999), 20.0)],
    [("A", t(9, 1, 30), 11.0)],
    [("A", t(9, 6, 5), 21.0)],
    [("A", t(9, 3), 12.0)],
    [("A", t(9, 4), 13.0)],
    [("Z", t(10, 0), 1.0)],
]


def _write_batches(folder):
    schema = pa.schema(
        [
            ("seq", pa.int64()),
            ("symbol", pa.string()),
            ("price", pa.float64()),
            ("event_time", pa.timestamp("us", tz="UTC")),
            ("ingest_time", pa.timestamp("us", tz="UTC")),
        ]
    )
    seq = 0
    now = time.time() - 1000
    for i, batch in enumerate(BATCHES):
        rows = []
        for symbol, ts, price in batch:
            seq += 1
            rows.append({"seq": seq, "symbol": symbol, "price": price, "event_time": ts, "ingest_time": ts})
        path = os.path.join(folder, f"batch-{i:02d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (now + i, now + i))


def test_watermark_drops_late_tick_and_flushes(spark):
    folder = tempfile.mkdtemp(prefix="ticks-", dir="/tmp")
    _write_batches(folder)
    schema = "seq bigint, symbol string, price double, event_time timestamp, ingest_time timestamp"
    ticks = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    bars = J.stream_close(J.watermarked(ticks.filter(F.col("event_time").isNotNull())), ["event_time", "ingest_time", "seq"], ["price"])
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    q = (
        bars.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/ck")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p.get("stateOperators", [])
    )
    out = {(r.symbol, r.window_start.strftime("%H:%M")): r.price for r in spark.read.parquet(f"{run}/out").collect()}
    assert out == {("A", "09:01"): 12.0, ("A", "09:06"): 21.0}
    assert dropped == 1


def test_bar_sink_restart_adds_nothing(spark):
    from tickwise.session import new_run_dir

    run = new_run_dir(spark, "restart-test")
    first = J.stream_bars_sink(spark, sf_dir("sf0.001"), run=run).collect()
    second = J.stream_bars_sink(spark, sf_dir("sf0.001"), run=run).collect()
    keys_first = sorted((r.symbol, r.window_start) for r in first)
    keys_second = sorted((r.symbol, r.window_start) for r in second)
    assert keys_first == keys_second
    assert len(set(keys_second)) == len(keys_second)
    assert list(second[0].asDict()) == BAR_COLUMNS


def test_ingest_restart_adds_nothing(spark):
    from tickwise.session import new_run_dir

    run = new_run_dir(spark, "ingest-restart")
    first = J.stream_ingest_ticks(spark, sf_dir("sf0.001"), run=run).count()
    again = J.stream_ingest_ticks(spark, sf_dir("sf0.001"), run=run)
    assert again.count() == first == again.select("partition", "offset").distinct().count()


def test_late_data_report_counts_the_dropped_tick(spark):
    folder = tempfile.mkdtemp(prefix="ticks-", dir="/tmp")
    _write_batches(folder)
    schema = "seq bigint, symbol string, price double, event_time timestamp, ingest_time timestamp"
    ticks = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = J.late_data_report(spark, ticks, run).collect()
    assert sum(r.rows_dropped_late for r in report) == 1
    assert sum(r.input_rows for r in report) == sum(len(b) for b in BATCHES)
    marks = [r.watermark for r in sorted(report, key=lambda r: r.batch_id) if r.watermark]
    assert marks == sorted(marks)


def test_late_data_report_over_whole_history(spark):
    report = J.stream_late_data(spark, sf_dir("sf0.001")).collect()
    assert report and sum(r.rows_dropped_late for r in report) == 0


def test_table_stream_reads_a_folder_table(spark):
    from tickwise.session import new_run_dir
    from tickwise.streaming import sources

    folder = new_run_dir(spark, "folder-table")
    history = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "tick_history.parquet"))
    history.repartition(3).write.parquet(os.path.join(folder, "tick_history.parquet"))
    stream = sources.tick_history_stream(spark, folder)
    run = new_run_dir(spark, "folder-table-run")
    J.run_to_parquet(stream, f"{run}/out", f"{run}/ck")
    assert spark.read.parquet(f"{run}/out").count() == history.count()


def test_topic_streams_keep_every_record_across_restarts(spark):
    """Topic partitions that land one after another, hours of broker time apart, and then once more as copies."""
    from tickwise.plans import topic
    from tickwise.session import new_run_dir

    folder = new_run_dir(spark, "landing")
    messages = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "tick_messages.parquet"))
    partitions = sorted(r[0] for r in messages.select("partition").distinct().collect())
    jobs = [(J.stream_source, topic.dedupe_messages), (J.stream_ingest_ticks, topic.messages_to_ticks), (J.stream_tick_quality, topic.tick_quality_by_symbol)]
    runs = [new_run_dir(spark, "landing-run") for _ in jobs]
    for part in (partitions[-1:], partitions[:-1], partitions[:2]):
        messages.filter(F.col("partition").isin(part)).write.mode("append").parquet(f"{folder}/tick_messages.parquet")
        found = [stream(spark, folder, run=run) for (stream, _), run in zip(jobs, runs)]
    for stream, (_, batch) in zip(found, jobs):
        expected = batch(spark, sf_dir("sf0.001")).select(*stream.columns)
        assert sorted(map(str, stream.collect())) == sorted(map(str, expected.collect()))


def test_every_late_tick_counts(spark):
    """Made-up ticks: twenty late ones of one symbol and window in the last of four micro-batches."""
    at = lambda hour, minute: dt.datetime(2026, 3, 2, hour, minute)
    folder, schema = tempfile.mkdtemp(prefix="ticks-", dir="/tmp"), "seq bigint, symbol string, price double, event_time timestamp, ingest_time timestamp"
    ticks = spark.readStream.schema(schema).parquet(folder)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch in ([(9, 2)], [(12, 0)], [(12, 1)], [(9, 3)] * 20 + [(12, 2)]):
        rows = [(i, "A", 1.0 + i, at(*t), at(13, 0)) for i, t in enumerate(batch)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        report = J.late_data_report(spark, ticks, run)
    assert [r.rows_dropped_late for r in report.orderBy("batch_id").collect()] == [0, 0, 0, 20]


def test_quote_files_read_in_parts_keep_their_line_numbers(spark):
    """Made-up quote files, one with a space and a plus sign in its name; a restart publishes only the new one."""
    folder, run = tempfile.mkdtemp(prefix="quotes-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    line = lambda i: ",".join(["S" + str(i), "E", *[""] * 19, "1.5", "", "09:00:00.000", "", "", "02-03-2026"])
    expected = []
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        for name, count in (("day 1+a.csv", 400), ("day2.csv", 3)):
            with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
                out.write("\n".join(["header", *(line(i) for i in range(2, count + 2))]))
            expected += [(name, i, f"S{i},E,1.5,09:00:00.000,02-03-2026") for i in range(2, count + 2)]
            found = J.publish_landed_files(spark, f"file://{folder}", f"file://{run}/topic", f"file://{run}/checkpoint")
            assert sorted((r.file_name, r.line_no, r.value) for r in found.collect()) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spark.read.parquet(f"{run}/topic/batch_id=1").count() == 3


def test_late_ticks_keep_known_offsets_as_maps(spark):
    """Made-up messages: a late tick comes in the third micro-batch and, exported again, in the fourth, next to a new one."""
    folder, run = tempfile.mkdtemp(prefix="topic-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "partition int, offset bigint, broker_time timestamp, msg_key string, value string"
    at = dt.datetime(2026, 3, 2, 13, 0)
    row = lambda offset, time: (0, offset, at, "A", f"A,E,1.5,{time}:00.000,02-03-2026")
    messages = spark.readStream.schema(schema).parquet(folder)
    first = [row(i, "12:00") for i in range(32_700, 32_800)]
    for batch in (first, [row(40_000, "12:01")], [row(7, "09:03")] * 2, [row(7, "09:03"), row(8, "09:03"), *first]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(folder)
        late = J.topic_late_ticks(messages, run)
    assert sorted(r.offset for r in late.collect()) == [7, 8]
    maps = spark.read.parquet(f"{run}/offsets")
    assert maps.count() == 5 and maps.agg(F.sum(F.bitmap_count("bits"))).first()[0] == 103


def test_late_ticks_read_each_record_once(spark):
    """Made-up messages, one exported twice; the stream counts every message text that it takes in."""
    folder, run = tempfile.mkdtemp(prefix="topic-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "partition int, offset bigint, broker_time timestamp, msg_key string, value string"
    at = dt.datetime(2026, 3, 2, 13, 0)
    taken = spark.sparkContext.accumulator(0)

    def count(value):
        taken.add(1)
        return value

    messages = spark.readStream.schema(schema).parquet(folder).withColumn("value", F.udf(count)("value"))
    for batch in ([(0, "12:00"), (1, None)], [(2, "12:01")], [(3, "09:03"), (3, "09:03"), (0, "12:00"), (4, None)]):
        rows = [(0, offset, at, None, time and f"A,E,1.5,{time}:00.000,02-03-2026") for offset, time in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        late = J.topic_late_ticks(messages, run)
    assert [r.offset for r in late.collect()] == [3]
    assert taken.value == 7
    marks = spark.read.parquet(f"{run}/marks").orderBy("batch_id").collect()
    assert [r.input_rows for r in marks] == [1, 1, 1]


def test_topic_bars_decode_only_the_fields_they_need(spark):
    """Made-up messages: repeated, without a symbol or text, without a price, and of no real day."""
    at = dt.datetime(2026, 3, 2, 13, 0)
    texts = ["A.FR,E,1.5,09:02:00.000,02-03-2026"] * 2 + ["A.FR,E,2.5,09:03:00.000,02-03-2026", ",E,3.5,09:02:00.000,02-03-2026", None, "", "B,E,,09:02:00.000,02-03-2026", "B,E,1,09:02:00.000,31-02-2026"]
    rows = [(0, max(i, 1), at, None, text) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "partition int, offset bigint, broker_time timestamp, msg_key string, value string")
    bars = J.topic_bar_stream(messages)
    assert sorted((r.symbol, r.price) for r in bars.collect()) == [("", 3.5), ("A.FR", 2.5)]
    plan = bars._jdf.queryExecution().optimizedPlan().toString()
    assert "exchange" not in plan and "security_type" not in plan
