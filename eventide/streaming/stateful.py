"""Keyed-state stream operators built on ``applyInPandasWithState``.

Each operator keeps a small state per key (a transaction, a sensor, a city)
and is fed the key's new rows of each micro-batch.  Event-time deadlines use
the query's watermark: rows older than the watermark are late and dropped by
Spark before the state function sees them, so the watermark delay must cover
the input's disorder.

A finite replay never advances the watermark past its last rows, so open
deadlines would never fire.  :func:`with_end_marker` appends one far-future
row that moves the watermark past everything; the operators ignore it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

END_KEY = "\u0000end"
END_TIME = 7258118400  # 2200-01-01 00:00:00 UTC in epoch seconds, inside pandas' time range


def with_end_marker(stream: DataFrame, key: str, time_col: str, end_rows: DataFrame) -> DataFrame:
    """Union a stream with rows that carry :data:`END_KEY` and a far-future time.

    ``end_rows`` must be a stream with the same columns (for example a file
    stream over a folder holding the marker row).
    """
    return stream.unionByName(end_rows)


# ---- reconciliation alerts ----------------------------------------------------------------

ALERT_SCHEMA = "tx_id STRING, alert STRING, deadline BIGINT"
_ALERT_STATE = "rows BINARY"
_ALERT_ROWS = pa.schema({"tx_id": pa.string(), "pay": pa.bool_(), "ts": pa.int64(), "waits": pa.bool_()})
#: Transactions share a state with others whose hash has the same remainder by this number.
TRANSACTION_GROUPS = 256


def follow_transactions(rows: pd.DataFrame, watermark: int, pay_wait: int, receipt_wait: int,
                        retention: int) -> tuple[pd.DataFrame, pd.DataFrame, int]:
    """Alerts due at the watermark (in ms), the rows to hold on to, and the time in ms of their next change.

    ``rows`` has payments and receipts by ``tx_id, pay, ts``, those held before
    first.  One ``waits`` until a counterpart is there in time or its alert is given.
    """
    never = np.iinfo("int64").max // 2000
    rows = rows.assign(code=pd.factorize(rows["tx_id"], use_na_sentinel=False)[0]).drop_duplicates(["code", "pay", "ts"])
    code, pay, ts = (rows[name].to_numpy() for name in ("code", "pay", "ts"))
    first = np.full((2, code.max(initial=-1) + 1), never)
    np.minimum.at(first, (pay.astype(int), code), ts)
    deadline = ts + np.where(pay, pay_wait, receipt_wait)
    waits = rows["waits"].to_numpy() & (first[1 - pay.astype(int), code] > deadline)
    due = waits & (deadline * 1000 < watermark)
    alerts = pd.DataFrame({"tx_id": rows["tx_id"], "alert": np.where(pay, "receipt_late", "pay_late"), "deadline": deadline})[due]
    waits &= ~due
    until = np.zeros(first.shape[1], "int64")  # a transaction is held until then, and while one of its rows waits
    np.maximum.at(until, code, ts + retention)
    pending = np.bincount(code, waits, len(until)) > 0
    kept = (pending | (until * 1000 >= watermark))[code]
    change = np.where(waits, deadline, np.where(pending[code], never, until[code]))[kept].min(initial=never)
    return alerts, rows.assign(waits=waits).loc[kept, _ALERT_ROWS.names], int(change) * 1000


def reconcile_alerts_stream(pays: DataFrame, receipts: DataFrame, pay_wait: int = 10,
                            receipt_wait: int = 5, delay: str = "1 minute",
                            retention: int = 86400) -> DataFrame:
    """Streaming alerts for payments without a receipt and receipts without a payment.

    ``pays`` has ``tx_id, ts`` (payments only), ``receipts`` has ``tx_id, ts``;
    times are epoch seconds.  A payment's deadline ``ts + pay_wait`` passes
    without alert when a receipt at or before it was seen; otherwise
    ``receipt_late`` fires once the watermark passes the deadline.  Receipts
    likewise with ``receipt_wait`` and ``pay_late``.  A transaction is forgotten
    ``retention`` seconds after its last row once nothing is pending; a
    counterpart that comes still later is taken for one that never had any.
    Output mode is append, so a file sink with a checkpoint never repeats an alert.

    Transactions are short and many, so they are followed in
    :data:`TRANSACTION_GROUPS` groups, each with one state for all its transactions.
    """
    side = lambda rows, pay: rows.select("tx_id", F.col("ts").cast("bigint").alias("ts"), F.lit(pay).alias("pay"))
    tagged = side(pays, True).unionByName(side(receipts, False))
    timed = tagged.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay) \
        .withColumn("part", F.pmod(F.xxhash64("tx_id"), F.lit(TRANSACTION_GROUPS)))

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        new = [pdf.loc[pdf["tx_id"] != END_KEY, ["tx_id", "pay", "ts"]].assign(waits=True) for pdf in frames]
        rows = pd.concat([*held, *new]) if held or new else _ALERT_ROWS.empty_table().to_pandas()
        watermark = state.getCurrentWatermarkMs()
        alerts, kept, change = follow_transactions(rows, watermark, pay_wait, receipt_wait, retention)
        if len(kept):
            table = pa.Table.from_pandas(kept, _ALERT_ROWS, preserve_index=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            state.update((sink.getvalue().to_pybytes(),))
            state.setTimeoutTimestamp(max(change, watermark + 1))
        elif state.exists:
            state.remove()
        if len(alerts):
            yield alerts

    return timed.groupBy("part").applyInPandasWithState(
        step, ALERT_SCHEMA, _ALERT_STATE, "append", GroupStateTimeout.EventTimeTimeout)


# ---- running totals -----------------------------------------------------------------------

RUNNING_SCHEMA = "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, running_sum BIGINT, running_count BIGINT"
_RUNNING_STATE = "total BIGINT, rows BIGINT"
#: So many readings are given at a time.
READINGS = 1 << 16


def in_arrival_order(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``seq, ts, vc`` (NaN for null) of one sensor's readings in a batch, by ``seq``, in pieces of bounded size.

    Only these numbers are held for the whole batch, as a busy sensor may have most of it.
    """
    parts = [(pdf["seq"].to_numpy("int64"), pdf["ts"].to_numpy("int64"), pdf["vc"].to_numpy("float64", na_value=np.nan))
             for pdf in frames]
    seq, ts, vc = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(seq, kind="stable")
    for first in range(0, len(order), READINGS):
        piece = order[first:first + READINGS]
        yield seq[piece], ts[piece], vc[piece]


def _integers(values: np.ndarray, null: np.ndarray) -> pd.Series:
    return pd.Series(pd.arrays.IntegerArray(np.where(null, 0, values).astype("int64"), null))


def running_totals_stream(readings: DataFrame) -> DataFrame:
    """Running water-level sum and count per sensor, one output per reading, on a stream.

    The state is the sensor's totals; each batch's readings of a sensor are
    sorted by ``seq`` (arrival order) before they are added.
    """
    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, rows = state.get if state.exists else (0, 0)
        for seq, ts, vc in in_arrival_order(frames):
            sums = total + np.cumsum(np.nan_to_num(vc).astype("int64"))
            counts = rows + np.arange(1, len(seq) + 1)
            total, rows = int(sums[-1]), int(counts[-1])
            yield pd.DataFrame({"seq": seq, "sensor_id": key[0], "ts": ts, "vc": _integers(vc, np.isnan(vc)),
                                "running_sum": sums, "running_count": counts})
        state.update((total, rows))

    return readings.select("sensor_id", "seq", "ts", "vc").groupBy("sensor_id").applyInPandasWithState(
        step, RUNNING_SCHEMA, _RUNNING_STATE, "append", GroupStateTimeout.NoTimeout)


# ---- as-of join -----------------------------------------------------------------------------

ASOF_SCHEMA = "seq BIGINT, user_id BIGINT, city_id INT, ts BIGINT, version_ts BIGINT, city_name STRING"
_ASOF_STATE = "moves STRING, versions STRING"


def asof_join_stream(moves: DataFrame, versions: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Event-time as-of join of moves to city versions on streams (times in epoch ms).

    Moves are held in the city's state until the watermark passes their
    time, then joined to the newest version at or before it (moves without
    one are dropped).  Versions superseded by a newer version that is itself
    before the watermark are discarded.
    """
    m = moves.select(F.col("city_id").cast("int"), F.lit("move").alias("side"), "seq", "user_id",
                     F.col("ts").cast("bigint").alias("ts"), F.lit(None).cast("string").alias("city_name"))
    v = versions.select(F.col("city_id").cast("int"), F.lit("version").alias("side"),
                        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("user_id"),
                        F.col("ts").cast("bigint").alias("ts"), "city_name")
    timed = m.unionByName(v).withColumn("event_time", F.timestamp_millis("ts")) \
        .withWatermark("event_time", delay)

    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        city = key[0]
        if state.exists:
            held = json.loads(state.get[0])
            known = json.loads(state.get[1])
        else:
            held, known = [], []
        for pdf in frames:
            for side, seq, user, ts, name in zip(pdf["side"], pdf["seq"], pdf["user_id"], pdf["ts"],
                                                 pdf["city_name"]):
                if side == "move":
                    held.append([int(seq), int(user), int(ts)])
                else:
                    known.append([int(ts), name])
        watermark = state.getCurrentWatermarkMs()
        known.sort(key=lambda x: (x[0], x[1]))
        out, keep = [], []
        for seq, user, ts in held:
            if ts < watermark:
                best = None
                for vts, name in known:
                    if vts <= ts:
                        best = (vts, name)
                    else:
                        break
                if best is not None:
                    out.append((seq, user, city, ts, best[0], best[1]))
            else:
                keep.append([seq, user, ts])
        settled = [x for x in known if x[0] < watermark]
        known = ([settled[-1]] if settled else []) + [x for x in known if x[0] >= watermark]
        if keep or known:
            state.update((json.dumps(keep), json.dumps(known)))
            if keep:
                state.setTimeoutTimestamp(max(min(t for _, _, t in keep), watermark + 1))
        else:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["seq", "user_id", "city_id", "ts", "version_ts", "city_name"])

    return timed.groupBy("city_id").applyInPandasWithState(
        step, ASOF_SCHEMA, _ASOF_STATE, "append", GroupStateTimeout.EventTimeTimeout)


# ---- rolling values and changelog ---------------------------------------------------------

ROLLING_SCHEMA = ("seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, cnt BIGINT, sum_vc BIGINT, "
                  "vals BIGINT, first_ts BIGINT, max_vc INT, min_vc INT")
_ROLLING_STATE = "cnt BIGINT, sum_vc BIGINT, vals BIGINT, first_ts BIGINT, max_vc INT, min_vc INT"


def rolling_stream(readings: DataFrame) -> DataFrame:
    """Per sensor and reading, in arrival order: count, level sum (null while all
    null), first reading's time, and running maximum and minimum level.

    The state holds the sensor's aggregates, so the values continue across
    micro-batches and restarts.  :func:`changelog_from_rolling` turns the
    output into a retract/add changelog.
    """
    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cnt, total, vals, first_ts, hi, lo = state.get if state.exists else (0, None, 0, None, None, None)
        for seq, ts, vc in in_arrival_order(frames):
            null = np.isnan(vc)
            first_ts = int(ts[0]) if first_ts is None else first_ts
            counts, values = cnt + np.arange(1, len(seq) + 1), vals + np.cumsum(~null)
            sums = (total or 0) + np.cumsum(np.nan_to_num(vc).astype("int64"))
            highest = np.fmax.accumulate(np.append(np.nan if hi is None else hi, vc))[1:]
            lowest = np.fmin.accumulate(np.append(np.nan if lo is None else lo, vc))[1:]
            cnt, vals = int(counts[-1]), int(values[-1])
            if vals:
                total, hi, lo = int(sums[-1]), int(highest[-1]), int(lowest[-1])
            none = values == 0
            yield pd.DataFrame({"seq": seq, "sensor_id": key[0], "ts": ts, "vc": _integers(vc, null), "cnt": counts,
                                "sum_vc": _integers(sums, none), "vals": values, "first_ts": first_ts,
                                "max_vc": _integers(highest, none), "min_vc": _integers(lowest, none)})
        state.update((cnt, total, vals, first_ts, hi, lo))

    return readings.select("sensor_id", "seq", "ts", "vc").groupBy("sensor_id").applyInPandasWithState(
        step, ROLLING_SCHEMA, _ROLLING_STATE, "append", GroupStateTimeout.NoTimeout)


def changelog_from_rolling(rolling: DataFrame) -> DataFrame:
    """Retract/add rows from running aggregates (``cnt``, ``sum_vc``, ``vals`` = non-null
    count): the first reading adds its aggregate, each later one retracts the previous
    (count - 1, sum before this reading) and adds the new."""
    prev_vals = F.col("vals") - F.when(F.col("vc").isNotNull(), 1).otherwise(0)
    prev_sum = F.when(prev_vals == 0, F.lit(None)) \
        .otherwise(F.col("sum_vc") - F.coalesce(F.col("vc"), F.lit(0)))
    add = F.struct(F.lit(True).alias("is_add"), F.col("cnt").alias("cnt"), F.col("sum_vc").alias("sum_vc"))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col("cnt") - 1).alias("cnt"),
                       prev_sum.cast("bigint").alias("sum_vc"))
    rows = F.when(F.col("cnt") == 1, F.array(add)).otherwise(F.array(retract, add))
    return rolling.select("seq", "sensor_id", F.explode(rows).alias("_c")) \
        .select("seq", "sensor_id", "_c.is_add", "_c.cnt", "_c.sum_vc")
