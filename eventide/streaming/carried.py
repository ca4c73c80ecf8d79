"""Streams that carry a small table from batch to batch, and what they make of sensor readings.

Spark's own streaming operators go by event time.  The jobs here go by arrival:
a reading counts differently by what had arrived before it, from any sensor.
Each micro-batch is therefore handled by batch operators, which split busy
sensors over tasks, together with the table that the batch before it left.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventide.operators.joins import asof_join
from eventide.operators.ordering import top_k_per_group
from eventide.operators.sequence import framed_aggregates, running_aggregates
from eventide.operators.windows import arrival_watermarks, lateness_status, window_start
from eventide.streaming.runner import BATCH_COL, batch_folder

READING = "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT"

#: Takes the rows of a batch (None once the input has ended) and the carried table;
#: returns named results, among them the next ``state``.
Step = Callable[[DataFrame | None, DataFrame], dict[str, DataFrame]]


def _advance(spark: SparkSession, base: str, schema: str, step: Step, rows: DataFrame | None, batch_id: int) -> None:
    state = spark.read.schema(schema).parquet(batch_folder(f"{base}/state", batch_id - 1)) if batch_id \
        else spark.createDataFrame([], schema)
    for name, result in step(rows, state).items():
        result.write.mode("overwrite").parquet(batch_folder(f"{base}/{name}", batch_id))


def carry(stream: DataFrame, base: str, schema: str, step: Step, checkpoint: str) -> DataStreamWriter:
    """Run ``step`` on each micro-batch and write its results to folders under ``base``.

    A batch reads the state that the one before it wrote and overwrites its own
    results, so one that is replayed after a restart leaves the same behind.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _advance(batch.sparkSession, base, schema, step, batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def close(spark: SparkSession, base: str, schema: str, step: Step) -> None:
    """Give the results of an input that has ended.  If it goes on after all, the next batch replaces them."""
    last = spark.read.schema(f"{schema}, {BATCH_COL} BIGINT").parquet(f"{base}/state").agg(F.max(BATCH_COL)).first()[0]
    if last is not None:
        _advance(spark, base, schema, step, None, last + 1)


def _clock(rows: DataFrame | None, state: DataFrame) -> tuple[int | None, int | None]:
    """The greatest time before this batch and after it; all times have come once the input has ended."""
    before = state.agg(F.max("clock")).first()[0]
    latest = rows.agg(F.max("ts")).first()[0] if rows is not None else None
    return before, max((x for x in (before, latest) if x is not None), default=None)


def _watermarked(rows: DataFrame, before: int | None, delay: int) -> DataFrame:
    """Add the ``watermark`` at each reading's arrival, by all readings before it in this batch and earlier ones."""
    carried = F.lit(None if before is None else before - delay).cast("bigint")
    return arrival_watermarks(rows, "seq", "ts", delay).withColumn("watermark", F.greatest("watermark", carried))


def _or_none(rows: DataFrame | None, state: DataFrame) -> DataFrame:
    return state.sparkSession.createDataFrame([], READING) if rows is None else rows


def _with_clock(left: DataFrame, state: DataFrame, now: int | None) -> DataFrame:
    """The rows to carry and one with the ``clock`` alone."""
    clock = [] if now is None else [{"clock": now}]
    return left.unionByName(state.sparkSession.createDataFrame(clock, state.schema), allowMissingColumns=True)


# ---- windows ------------------------------------------------------------------------------

WINDOW_STATE = "sensor_id STRING, window_start BIGINT, readings BIGINT, sum_vc BIGINT, firings BIGINT, clock BIGINT"
WINDOW_FIRINGS = ("sensor_id STRING, window_start BIGINT, firing BIGINT, late BOOLEAN, seq BIGINT, readings BIGINT, "
                  "sum_vc BIGINT")


def window_firings(size: int = 5, delay: int = 2, lateness: int = 2) -> Step:
    """Each firing of a sensor's windows, in ``firings``, and the readings that came too late, in ``dropped``.

    A window fires with its readings on time once the watermark reaches its end,
    and again for each late reading.  It is carried until the lateness is over.
    """
    keys = ["sensor_id", "window_start"]
    none = F.lit(None).cast("bigint").alias("seq")

    def step(rows: DataFrame | None, state: DataFrame) -> dict[str, DataFrame]:
        before, now = _clock(rows, state)
        end = F.col("window_start") + size
        passed = F.lit(True) if rows is None else end <= now - delay
        marked = _watermarked(_or_none(rows, state), before, delay).withColumn("window_start", window_start(F.col("ts"), size)) \
            .withColumn("status", lateness_status(F.col("watermark"), end, lateness))
        on_time = marked.where("status = 'on_time'").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"), F.lit(0).alias("firings"))
        held = state.where("clock IS NULL").drop("clock").unionByName(on_time).groupBy(*keys).agg(
            F.sum("readings").alias("readings"), F.sum("sum_vc").alias("sum_vc"), F.max("firings").alias("firings"))
        due = (F.col("firings") == 0) & passed
        # What is held comes first, with the firing on time if that is due now; late readings follow one by one.
        steps = held.select(*keys, none, "readings", "sum_vc", F.when(due, 1).otherwise(F.col("firings")).alias("firings"),
                            due.alias("fires")).unionByName(marked.where("status = 'late'").select(
                                *keys, "seq", F.lit(1).alias("readings"), F.col("vc").alias("sum_vc"), F.lit(1).alias("firings"),
                                F.lit(True).alias("fires")))
        so_far = Window.partitionBy(*keys).orderBy(F.col("seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
        steps = steps.select(*keys, "seq", "fires", *(F.sum(name).over(so_far).alias(name)
                                                      for name in ("readings", "sum_vc", "firings"))).persist()
        left = steps.groupBy(*keys).agg(F.max("readings").alias("readings"), F.max_by("sum_vc", "readings").alias("sum_vc"),
                                        F.max("firings").alias("firings")).where(~passed | (end + lateness > (now or 0) - delay))
        return {"firings": steps.where("fires").select(*keys, F.col("firings").alias("firing"),
                                                       F.col("seq").isNotNull().alias("late"), "seq", "readings", "sum_vc"),
                "dropped": marked.where("status = 'dropped'").select("seq", "sensor_id", "ts", "vc", "window_start"),
                "state": _with_clock(left, state, now)}

    return step


# ---- sessions -----------------------------------------------------------------------------

SESSION_STATE = ("sensor_id STRING, session_start BIGINT, session_end BIGINT, readings BIGINT, sum_vc BIGINT, "
                 "fired BOOLEAN, clock BIGINT")
SESSION_FIRINGS = "sensor_id STRING, session_start BIGINT, session_end BIGINT, late BOOLEAN, readings BIGINT, sum_vc BIGINT"
_SESSION_RESULT = f"kind STRING, {SESSION_FIRINGS}, fired BOOLEAN, seq BIGINT"


def follow_sessions(events: list[tuple], sessions: list[dict], last: float, gap: int, lateness: int) -> list[dict]:
    """Take one sensor's readings in order of arrival; returns firings, dropped readings and the sessions left.

    An event is ``(seq, watermark, ts, readings, sum_vc)``.
    """
    out = []

    def fire(watermark: float) -> None:
        for session in sessions:
            if not session["fired"] and session["session_end"] <= watermark:
                session["fired"] = True
                out.append({**session, "kind": "firing", "late": False})
        sessions[:] = [session for session in sessions if watermark < session["session_end"] + lateness]

    for seq, watermark, ts, readings, total in events:
        fire(watermark)
        met = [x for x in sessions if x["session_start"] <= ts + gap and ts <= x["session_end"]]
        if not met and watermark >= ts + gap + lateness:
            out.append({"kind": "dropped", "seq": seq, "session_start": ts, "readings": readings, "sum_vc": total})
            continue
        sums = [x for x in (total, *(session["sum_vc"] for session in met)) if x is not None]
        joined = {"session_start": min([ts, *(x["session_start"] for x in met)]),
                  "session_end": max([ts + gap, *(x["session_end"] for x in met)]),
                  "readings": readings + sum(x["readings"] for x in met), "sum_vc": sum(sums) if sums else None}
        joined["fired"] = joined["session_end"] <= watermark
        sessions[:] = [x for x in sessions if x not in met] + [joined]
        if joined["fired"]:
            out.append({**joined, "kind": "firing", "late": True})
    fire(last)
    return out + [{**session, "kind": "session"} for session in sessions]


def session_firings(gap: int = 5, delay: int = 2, lateness: int = 2) -> Step:
    """Each firing of a sensor's sessions, in ``firings``, and the readings that came too late, in ``dropped``.

    Late readings may extend sessions, merge them and fire them again.  A
    sensor's readings between two late ones are first summed by their time and
    watermark, which are whole seconds, so a busy sensor brings few rows to the
    task that follows its sessions.
    """
    def step(rows: DataFrame | None, state: DataFrame) -> dict[str, DataFrame]:
        before, now = _clock(rows, state)
        last = float("inf") if rows is None else now - delay
        late = F.coalesce(F.col("watermark") >= F.col("ts") + gap, F.lit(False))
        marked = _watermarked(_or_none(rows, state), before, delay).withColumn("late", late.cast("int"))
        marked = running_aggregates(marked, ["sensor_id"], "seq", {"block": ("sum", "late")}, include_current=False)
        own = F.when(F.col("late") == 1, F.col("seq")).alias("own")
        events = marked.groupBy("sensor_id", F.coalesce("block", F.lit(0)).alias("block"), own, "watermark", "ts").agg(
            F.min("seq").alias("seq"), F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("sum_vc"))

        def follow(key: tuple, new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            plain = lambda frame, names: frame[names].astype(object).where(frame[names].notna(), None)
            arrived = [(seq, float("-inf") if mark is None else mark, ts, n, total) for seq, mark, ts, n, total in plain(
                new.sort_values("seq"), ["seq", "watermark", "ts", "readings", "sum_vc"]).itertuples(index=False)]
            held = plain(old, ["session_start", "session_end", "readings", "sum_vc", "fired"]).to_dict("records")
            names = [part.split()[0] for part in _SESSION_RESULT.split(", ")]
            out = pd.DataFrame(follow_sessions(arrived, held, last, gap, lateness), columns=names).astype(object)
            out["sensor_id"] = key[0]
            return out.where(out.notna(), None)

        found = events.groupBy("sensor_id").cogroup(state.where("clock IS NULL").groupBy("sensor_id")).applyInPandas(
            follow, _SESSION_RESULT).persist()
        left = found.where("kind = 'session'").select("sensor_id", "session_start", "session_end", "readings", "sum_vc", "fired")
        return {"firings": found.where("kind = 'firing'").drop("kind", "fired", "seq"),
                "dropped": found.where("kind = 'dropped'").select("seq", "sensor_id", F.col("session_start").alias("ts")),
                "state": _with_clock(left, state, now)}

    return step


# ---- counts of readings -------------------------------------------------------------------

MONITOR_STATE = "sensor_id STRING, seq BIGINT, vc INT, counts BIGINT"
MONITOR_RESULT = "kind STRING, seq BIGINT, sensor_id STRING, n BIGINT, readings BIGINT, sum_vc BIGINT"


def reading_monitor(short: int = 3, group: int = 5, slide: int = 2) -> Step:
    """Results by number of readings, in ``results``, of three kinds.

    ``moving`` covers each reading and up to ``short - 1`` before it, ``group`` each
    ``group`` readings, and ``sliding`` the last ``group`` at every ``slide``-th
    reading once there are so many.  A sensor's last readings are carried; the
    oldest of them counts for all before it, so that numbers go on from there.
    """
    last = max(short, group) - 1

    def step(rows: DataFrame | None, state: DataFrame) -> dict[str, DataFrame]:
        new = _or_none(rows, state).select("sensor_id", "seq", "vc", F.lit(1).cast("bigint").alias("counts"), F.lit(True).alias("new"))
        numbered = running_aggregates(state.withColumn("new", F.lit(False)).unionByName(new), ["sensor_id"], "seq",
                                      {"n": ("sum", "counts")}).drop("counts").persist()
        sums = {"readings": F.count(F.lit(1)), "sum_vc": F.sum(F.col("vc").cast("bigint"))}
        moving = framed_aggregates(numbered, ["sensor_id"], "n", short, sums).withColumn("kind", F.lit("moving"))
        groups = framed_aggregates(numbered, ["sensor_id"], "n", group, sums).where(F.col("n") >= group).withColumn(
            "kind", F.explode(F.array_compact(F.array(
                F.when(F.col("n") % group == 0, "group"), F.when((F.col("n") - group) % slide == 0, "sliding")))))
        found = moving.unionByName(groups).where("new").select("kind", "seq", "sensor_id", "n", "readings", "sum_vc")
        left = top_k_per_group(numbered, ["sensor_id"], [F.desc("n")], last, "back")
        oldest = (F.col("back") == last) | (F.col("n") == 1)
        return {"results": found, "state": left.select(
            "sensor_id", "seq", "vc", F.when(oldest, F.col("n")).otherwise(1).alias("counts"))}

    return step


# ---- newest version at arrival ------------------------------------------------------------

ARRIVAL = "seq BIGINT, user_name STRING, city_id INT, ts BIGINT, city_name STRING, is_version BOOLEAN"
VERSION_STATE = "city_id INT, ts BIGINT, city_name STRING, clock BIGINT"
LATEST_RESULT = "seq BIGINT, user_name STRING, city_id INT, ts BIGINT, version_ts BIGINT, city_name STRING"


def latest_versions(lag: int = 3_600_000) -> Step:
    """Moves with the newest city version that had arrived by then, in ``moves``; what is given is never revised.

    A version arrives ``lag`` ms after its time, a move at the greatest time of all
    moves up to it.  Carried are the newest version of each city that has arrived,
    those still to arrive, and the clock.
    """
    def step(rows: DataFrame | None, state: DataFrame) -> dict[str, DataFrame]:
        moves = rows.where("NOT is_version").drop("city_name", "is_version")
        before, now = _clock(moves, state)
        clock = F.greatest("_before", "ts", F.lit(before).cast("bigint"))
        moves = arrival_watermarks(moves, "seq", "ts", 0, "_before").withColumn("clock", clock).drop("_before")
        versions = state.where("clock IS NULL").drop("clock").unionByName(
            rows.where("is_version").select("city_id", "ts", "city_name")).withColumn("arrival", F.col("ts") + lag)
        versions = versions.withColumnRenamed("ts", "version_ts").persist()
        found = asof_join(moves.where("city_id IS NOT NULL"), versions, "city_id", "clock", "arrival", ["version_ts", "city_name"])
        arrived = F.lit(False) if now is None else F.col("arrival") <= now
        newest = versions.where(arrived).groupBy("city_id").agg(F.max(F.struct("version_ts", "city_name")).alias("v"))
        left = newest.select("city_id", "v.*").unionByName(versions.where(~arrived).drop("arrival"))
        return {"moves": found.select("seq", "user_name", "city_id", "ts", "version_ts", "city_name"),
                "state": _with_clock(left.withColumnRenamed("version_ts", "ts"), state, now)}

    return step
