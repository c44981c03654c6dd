"""Sliding event-time windows in batch, and a replay of the streaming watermark.

Windows are epoch-aligned ``[start, start + size)`` with starts every
``slide``; an order at time ``t`` falls in ``size / slide`` windows.  The
obvious plan (expand every order into its windows, then group) shuffles
``size / slide`` rows per order: 60 for a one-hour window.  Here the work is
split so that the shuffles carry far fewer rows:

1. **Panes.**  Orders are summed per (key, slide-long pane) with a map-side
   partial aggregate.  A hot customer placing many orders a minute collapses
   to one row per minute before anything leaves its task.
2. **Chunks.**  Window starts are grouped into chunks of several window
   lengths.  Each pane is sent to the one or two chunks its windows start
   in, partitioned by (key, chunk).
3. **Sweep.**  Inside a chunk each pane adds its cents where its first window
   starts and takes them back behind its last one.  Running sums in that
   order give the total of every stretch of equal windows, which is then
   written out window by window.  No task holds the windows it has written.

A hot key is spread over its chunks (one per few hours of event time), and
each task sees at most a chunk's worth of panes per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.money import cents_to_double
from changeflow.functions.timefmt import HOUR, MINUTE, floor_div

_UNITS = {
    "second": 1_000_000,
    "minute": MINUTE,
    "hour": HOUR,
    "day": 24 * HOUR,
}


def duration_micros(text: str) -> int:
    """``"10 minutes"`` -> microseconds."""
    amount, unit = text.strip().split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * _UNITS[unit])


def _chunk_micros(size: int, slide: int) -> int:
    chunk = max(4 * size, HOUR)
    return chunk - chunk % slide


def expand_and_sum(
    rows: DataFrame,
    by: list[str],
    lo: Column,
    hi: Column,
    size: int,
    slide: int,
    extra_keys: list[str] = (),
    touches: Column | None = None,
) -> DataFrame:
    """Sum ``cents`` of each row into every window start in ``[lo, hi]`` (micros).

    ``rows`` carry ``cents`` plus the ``by`` and ``extra_keys`` columns; the
    result has ``by``, ``extra_keys``, ``window_start`` (micros) and ``cents``.
    Rows are first combined per (keys, lo, hi), then co-located by
    (keys, chunk of window start) and swept in the order of their window starts.
    With ``touches``, only windows holding a row for which it is true are returned.
    """
    keys = list(by) + list(extra_keys)
    chunk = _chunk_micros(size, slide)
    touching = F.lit(1) if touches is None else F.max(touches.cast("int"))
    panes = rows.groupBy(*keys, lo.alias("lo"), hi.alias("hi")).agg(F.sum("cents").alias("cents"), touching.alias("touching"))
    panes = panes.where(F.col("lo") <= F.col("hi"))
    c_lo = floor_div(F.col("lo"), chunk)
    c_hi = floor_div(F.col("hi"), chunk)
    routed = panes.select("*", F.explode(F.sequence(c_lo, c_hi)).alias("chunk")).repartition(
        *by, "chunk"
    )
    first = F.greatest(F.col("lo"), F.col("chunk") * F.lit(chunk))
    behind = F.least(F.col("hi") + F.lit(slide), (F.col("chunk") + 1) * F.lit(chunk))
    edges = F.array(F.struct(first.alias("at"), F.lit(1).alias("sign")), F.struct(behind.alias("at"), F.lit(-1).alias("sign")))
    steps = routed.select(*keys, "chunk", "cents", "touching", F.inline(edges))
    # What ends goes before what begins, so a running sum never holds rows that share no window.
    in_order = Window.partitionBy(*by, "chunk", *extra_keys).orderBy("at", "sign")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amounts = F.sum(F.when(F.col("cents").isNotNull(), F.col("sign")).otherwise(0)).over(so_far)
    stretches = steps.select(
        *keys,
        "at",
        F.lead("at").over(in_order).alias("until"),
        F.sum(F.col("sign") * F.col("touching")).over(so_far).alias("touched"),
        F.when(amounts > 0, F.sum(F.col("sign") * F.col("cents")).over(so_far)).alias("cents"),
    ).where("touched > 0 and until > at")
    starts = F.sequence(F.col("at"), F.col("until") - F.lit(slide), F.lit(slide).cast("bigint"))
    return stretches.select(*keys, F.explode(starts).alias("window_start"), "cents")


def _window_columns(summed: DataFrame, by: list[str], size: int, extra: list[str] = ()) -> DataFrame:
    start = F.timestamp_micros(F.col("window_start"))
    return summed.select(
        *extra,
        start.alias("window_start"),
        F.timestamp_micros(F.col("window_start") + F.lit(size)).alias("window_end"),
        *by,
        cents_to_double(F.col("cents")).alias("total"),
    )


def sliding_totals(
    inserts: DataFrame,
    size: str = "10 minutes",
    slide: str = "1 minute",
    by: str = "customer_id",
) -> DataFrame:
    """Total spend per (window, ``by``) for windows of ``size`` sliding by ``slide``.

    Orders without a time are left out; a null key is a group of its own.
    Totals are exact sums of cents, null when every amount is null.
    """
    w, s = duration_micros(size), duration_micros(slide)
    if w % s:
        raise ValueError("window size must be a whole number of slides")
    timed = inserts.where(F.col("ordered_at").isNotNull())
    t = F.unix_micros("ordered_at")
    pane = t - F.pmod(t, F.lit(s))
    summed = expand_and_sum(timed, [by], pane - F.lit(w - s), pane, w, s)
    return _window_columns(summed, [by], w)


def open_panes(
    inserts: DataFrame, held: DataFrame | None, latest: int | None, size: str = "10 minutes", slide: str = "1 minute", delay: str = "10 minutes"
) -> DataFrame:
    """Panes a stream needs for the windows that are open while it counts a micro-batch of ``inserts``.

    ``held`` are the panes of the micro-batch before and ``latest`` the latest order time in them (micros), which
    sets the watermark. Returns ``customer_id, lo, hi`` (first and last window start, micros), ``cents``, ``latest`` and
    ``fresh``, true for panes of this micro-batch. Windows behind the watermark take no more orders and need no panes.
    """
    watermark = None if latest is None else latest - duration_micros(delay)
    marks = inserts.sparkSession.createDataFrame([(0, watermark)], "batch bigint, watermark bigint")
    marked = with_watermark_drops(inserts.withColumn("batch", F.lit(0).cast("bigint")), size, slide, delay, marks=marks)
    fresh = marked.where("lo <= hi").groupBy("customer_id", "lo", "hi").agg(
        F.sum("cents").alias("cents"), F.max(F.unix_micros("ordered_at")).alias("latest")
    ).withColumn("fresh", F.lit(True))
    if held is None:
        return fresh
    still_open = held if watermark is None else held.where(F.col("hi") + F.lit(duration_micros(size)) > F.lit(watermark))
    return fresh.unionByName(still_open.withColumn("fresh", F.lit(False)))


def changed_window_totals(panes: DataFrame, size: str = "10 minutes", slide: str = "1 minute") -> DataFrame:
    """Totals of the windows that hold a fresh pane, from what :func:`open_panes` returns."""
    w, s = duration_micros(size), duration_micros(slide)
    summed = expand_and_sum(panes, ["customer_id"], F.col("lo"), F.col("hi"), w, s, touches=F.col("fresh"))
    return _window_columns(summed, ["customer_id"], w)


def encode_window_messages(windows: DataFrame, by: str = "customer_id") -> DataFrame:
    """Each window total as the JSON message the spend stream publishes.

    ``{"window": {"start", "end"}, "<by>", "total"}`` with ISO-8601 UTC
    instants; null fields are omitted.
    """
    body = F.struct(
        F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end")).alias(
            "window"
        ),
        F.col(by),
        F.col("total"),
    )
    return windows.select(
        "window_start",
        by,
        F.to_json(
            body, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
        ).alias("msg_value"),
    )


def peak_window_per_customer(windows: DataFrame) -> DataFrame:
    """Each customer's window with the greatest total; ties go to the earliest start."""
    ranked = windows.where(F.col("customer_id").isNotNull() & F.col("total").isNotNull())
    # Total and start as one number keep this a hash aggregate: windows are reduced where they are, unsorted.
    # Microseconds of a timestamp stay far below 10 ** 18.
    cents = F.round(F.col("total") * F.lit(100.0)).cast("decimal(19,0)")
    rank = cents * F.lit(10**18).cast("decimal(19,0)") - F.unix_micros("window_start").cast("decimal(18,0)")
    return ranked.withColumn("rank", rank).groupBy("customer_id").agg(
        *[F.max_by(c, "rank").alias(c) for c in ("window_start", "window_end", "total")]
    )


# --- Replay of the streaming engine's watermark -----------------------------


def hourly_batches(inserts: DataFrame) -> DataFrame:
    """Batch of each record: the UTC clock hour of its log time (micros)."""
    lt = F.unix_micros("log_ts")
    return inserts.withColumn("batch", lt - F.pmod(lt, F.lit(HOUR)))


def split_batches(inserts: DataFrame, cut: str) -> DataFrame:
    """Two batches: records logged before instant ``cut``, then the rest."""
    return inserts.withColumn(
        "batch", F.when(F.col("log_ts") < F.lit(cut).cast("timestamp"), 0).otherwise(1).cast("bigint")
    )


def batch_watermarks(batched: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Watermark each batch runs with: latest order time of earlier batches minus ``delay``.

    One row per batch, so the table is bounded by the number of batches in
    the log's span (hours), not by its volume; a single ordered window over
    it is cheap.
    """
    d = duration_micros(delay)
    per_batch = batched.groupBy("batch").agg(F.max(F.unix_micros("ordered_at")).alias("max_t"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", (F.max("max_t").over(earlier) - F.lit(d)).alias("watermark"))


def with_watermark_drops(
    batched: DataFrame,
    size: str = "10 minutes",
    slide: str = "1 minute",
    delay: str = "10 minutes",
    marks: DataFrame | None = None,
) -> DataFrame:
    """Attach to each timed insert its batch watermark and the window starts it counts in.

    Adds ``watermark`` (micros, null for the first batch), ``lo`` and ``hi``
    (first and last counted window start, micros) and ``dropped_windows``.
    A window counts an insert only if it ends after the watermark, as the
    streaming aggregate does.  The watermark table has one row per batch and
    is broadcast.
    """
    w, s = duration_micros(size), duration_micros(slide)
    if marks is None:
        marks = batch_watermarks(batched, delay)
    timed = batched.where(F.col("ordered_at").isNotNull()).join(F.broadcast(marks), "batch", "left")
    t = F.unix_micros("ordered_at")
    pane = t - F.pmod(t, F.lit(s))
    first = pane - F.lit(w - s)
    # Smallest window start whose window ends after the watermark.
    limit = F.col("watermark") - F.lit(w)
    open_from = limit - F.pmod(limit, F.lit(s)) + F.lit(s)
    lo = F.when(F.col("watermark").isNull(), first).otherwise(F.greatest(first, open_from))
    counted = F.greatest(F.least((pane - lo) / F.lit(s) + 1, F.lit(w // s)), F.lit(0))
    return timed.select(
        "*",
        lo.alias("lo"),
        pane.alias("hi"),
        (F.lit(w // s) - counted).cast("int").alias("dropped_windows"),
    )


def late_records_against(
    batched: DataFrame,
    previous: DataFrame,
    size: str = "10 minutes",
    slide: str = "1 minute",
    delay: str = "10 minutes",
) -> DataFrame:
    """Late inserts of ``batched`` given the order times of earlier batches.

    ``previous`` holds ``batch`` and ``max_t`` (micros) rows for the batches
    before; the watermark of each batch of ``batched`` is computed over both.
    """
    d = duration_micros(delay)
    current = batched.groupBy("batch").agg(F.max(F.unix_micros("ordered_at")).alias("max_t"))
    both = previous.select("batch", "max_t").unionByName(current)
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = both.groupBy("batch").agg(F.max("max_t").alias("max_t")).select(
        "batch", (F.max("max_t").over(earlier) - F.lit(d)).alias("watermark")
    )
    marked = with_watermark_drops(batched, size, slide, delay, marks=marks)
    return _late_columns(marked)


def _late_columns(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("dropped_windows") > 0).select(
        "topic",
        "log_partition",
        "log_offset",
        "id",
        "customer_id",
        "ordered_at",
        F.timestamp_micros("watermark").alias("watermark"),
        "dropped_windows",
    )


def late_window_totals(
    batched: DataFrame, size: str = "10 minutes", slide: str = "1 minute", delay: str = "10 minutes"
) -> DataFrame:
    """Final window totals of the streaming job when fed batch by batch."""
    w, s = duration_micros(size), duration_micros(slide)
    marked = with_watermark_drops(batched, size, slide, delay)
    summed = expand_and_sum(marked, ["customer_id"], F.col("lo"), F.col("hi"), w, s)
    return _window_columns(summed, ["customer_id"], w)


def late_records(
    batched: DataFrame, size: str = "10 minutes", slide: str = "1 minute", delay: str = "10 minutes"
) -> DataFrame:
    """Inserts the streaming job drops from at least one window, with the watermark."""
    return _late_columns(with_watermark_drops(batched, size, slide, delay))


def window_updates(
    batched: DataFrame, size: str = "10 minutes", slide: str = "1 minute", delay: str = "10 minutes"
) -> DataFrame:
    """The update messages of each batch: running total of every touched window."""
    w, s = duration_micros(size), duration_micros(slide)
    marked = with_watermark_drops(batched, size, slide, delay)
    summed = expand_and_sum(
        marked, ["customer_id"], F.col("lo"), F.col("hi"), w, s, extra_keys=["batch"]
    )
    running = Window.partitionBy("customer_id", "window_start").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulated = summed.withColumn("cents", F.sum("cents").over(running))
    out = _window_columns(cumulated, ["customer_id"], w, extra=["batch"])
    return out.select(
        F.timestamp_micros("batch").alias("batch_hour"),
        "window_start",
        "window_end",
        "customer_id",
        "total",
    )
