"""Properties: input partitioning does not matter, decoding inverts encoding, plans keep Python off ticks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickwise.operators import bars as B
from tickwise.operators import messages as M
from tickwise.operators import signals as S
from tickwise.plans import history, replay, topic
from tickwise.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_bars_ignore_input_partitioning(spark):
    history_df = tables.tick_history(spark, sf_dir("sf0.001"))
    base = _rows(B.history_close(history_df))
    for shuffled in (history_df.repartition(13), history_df.repartition(3, "seq"), history_df.coalesce(1)):
        assert _rows(B.history_close(shuffled)) == base


def test_decoding_inverts_encoding(spark):
    """Encode the stored history as messages, decode them, and get the typed fields back."""
    history_df = tables.tick_history(spark, sf_dir("sf0.01"))
    encoded = replay.encode_history(history_df)
    messages = encoded.select(
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        F.current_timestamp().alias("broker_time"),
        F.lit(None).cast("string").alias("msg_key"),
        "value",
    )
    decoded = M.decode(messages).select(F.col("offset").alias("seq"), "symbol", "security_type", "price", "event_time")
    original = B.distinct_ticks(history_df).select(
        "seq",
        "symbol",
        "security_type",
        F.when(~F.isnan("price"), F.col("price")).alias("price"),
        "event_time",
    )
    # Symbols holding a comma cannot survive a comma-separated message.
    original = original.filter(~F.coalesce(F.col("symbol").contains(","), F.lit(False)))
    joined = original.join(decoded, "seq")
    assert joined.count() == original.count()
    mismatched = joined.filter(
        ~original["symbol"].eqNullSafe(F.coalesce(decoded["symbol"], F.lit("")))
        & ~(original["symbol"].isNull() & (decoded["symbol"] == F.lit("")))
        | ~F.coalesce(original["security_type"], F.lit("")).eqNullSafe(decoded["security_type"])
        | ~original["price"].eqNullSafe(decoded["price"])
        | ~original["event_time"].eqNullSafe(decoded["event_time"])
    )
    assert mismatched.count() == 0


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_python_runs_on_bars_not_ticks(spark, capsys):
    watched = S.watchlist_symbols(tables.watch_entries(spark, sf_dir("sf0.001")))
    plan = _plan(topic.watched_signals(tables.tick_messages(spark, sf_dir("sf0.001")), watched), capsys)
    python_at = plan.index("MapInPandas")
    # Below the Python step: the bar shuffle, the tick shuffle and a partial aggregate before it.
    below = plan[python_at:]
    assert below.index("Exchange hashpartitioning(symbol") < below.index("partial_max")
    assert "MapInPandas" not in below[len("MapInPandas") :]


def test_only_the_per_partition_table_meets_in_one_task(spark, capsys):
    lines = _plan(history.late_tick_report(spark, sf_dir("sf0.001")), capsys).splitlines()
    single = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert single, "the cumulative maximum over partition maxima runs in one task"
    for i in single:
        # The rows gathered into one task are the per-partition maxima, one row per partition.
        assert any("_pid" in line and "Aggregate" in line for line in lines[i : i + 4]), lines[i : i + 4]
