"""How long taxis wait for their next passenger: first-in, first-out queues, one per zone and fleet.

Trips don't name their taxi.  A taxi joins the queue of the zone where it drops
its passenger; each trip that begins there takes the taxi that has waited
longest, and a taxi that nobody takes leaves after a while.

Taxis are numbered in the order in which they join.  Since the first to join is
the first to go, a queue's state is one number: how many of them are gone.  A
pickup raises it by one, up to those that have joined; a taxi that gives up
raises it to that taxi's own number.  Any series of such steps comes down to
"add, but not below low or above high".  So each date's steps are first summed
up on their own, the sums are chained per queue, and each date is then played
out from the state in which it begins.  A busy zone is shared by as many tasks
as there are dates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.timefn import seconds_between

# Queues are played out in Python workers; ship the code with the task, so that
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUEUE = ["taxi_type", "location_id"]
_ENDLESS = 1 << 62
#: What happens at one instant, in order.
_JOINS, _PICKUP, _GIVES_UP = 0, 1, 2


def _rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each queue and date: what its steps do to the number of taxis gone."""
    date, step = None, (0, 0, _ENDLESS)
    names = [*_QUEUE, "day", "add", "low", "high"]
    for batch in batches:
        done = []
        for *at, kind, number in _rows(batch, *_QUEUE, "day", "kind", "number"):
            if at != date:
                if date:
                    done.append((*date, *step))
                date, step = at, (0, 0, _ENDLESS)
            add, low, high = step
            if kind == _PICKUP:
                step = add + 1, min(low + 1, number), min(high + 1, number)
            else:
                step = add, max(low, number), max(high, number)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if date:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*date, *step)], names)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many taxis are gone when each date of a queue begins."""
    queue, gone = None, 0
    for batch in batches:
        begins = []
        for *at, add, low, high in _rows(batch, *_QUEUE, "add", "low", "high"):
            if at != queue:
                queue, gone = at, 0
            begins.append(gone)
            gone = min(max(gone + add, low), high)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*_QUEUE, "day")), pa.array(begins, pa.int64())], [*_QUEUE, "day", "gone"])


def _play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickups that found a taxi waiting, with its number."""
    date, gone = None, 0
    for batch in batches:
        pickups, taken = [], []
        for k, (*at, begins, kind, number) in enumerate(_rows(batch, *_QUEUE, "day", "gone", "kind", "number")):
            if at != date:
                date, gone = at, begins
            if kind == _GIVES_UP:
                gone = max(gone, number)
            elif gone < number:
                gone += 1
                pickups.append(k)
                taken.append(gone)
        hired = batch.take(pa.array(pickups, pa.int64()))
        yield pa.RecordBatch.from_arrays([*(hired.column(c) for c in (*_QUEUE, "instant")), pa.array(taken, pa.int64())], [*_QUEUE, "hired_at", "number"])


def waits(trips: DataFrame, patience_minutes: int = 60) -> DataFrame:
    """Every taxi that began to wait, with ``hired_at``, null if it left empty after ``patience_minutes``.

    A taxi can be taken at the very instant at which it joins or would give up.
    Trips without a dropoff location add no taxi, and those without a pickup
    location take none.
    """
    day = F.unix_date(F.to_date("instant")).cast("long").alias("day")
    joins = trips.select("taxi_type", F.col("dropoff_loc").alias("location_id"), F.col("dropoff_time").alias("instant"), F.lit(_JOINS).alias("kind"))
    pickups = trips.select("taxi_type", F.col("pickup_loc").alias("location_id"), F.col("pickup_time").alias("instant"), F.lit(_PICKUP).alias("kind"))
    moves = joins.unionAll(pickups).where("location_id IS NOT NULL AND instant IS NOT NULL").select("*", day).checkpoint()
    joined = F.when(F.col("kind") == _JOINS, 1).otherwise(0)
    days = moves.groupBy(*_QUEUE, "day").agg(F.sum(joined).alias("joined"))
    earlier = Window.partitionBy(*_QUEUE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*_QUEUE, "day", F.coalesce(F.sum("joined").over(earlier), F.lit(0)).alias("before"))
    # A joining taxi's own number, and for a pickup the number of the last taxi that has joined.
    so_far = Window.partitionBy(*_QUEUE, "day").orderBy("instant", "kind").rowsBetween(Window.unboundedPreceding, 0)
    moves = moves.join(days, [*_QUEUE, "day"]).withColumn("number", F.col("before") + F.sum(joined).over(so_far)).drop("before").checkpoint()

    taxis = moves.where(F.col("kind") == _JOINS)
    leaves = taxis.withColumns({"instant": F.col("instant") + F.expr(f"INTERVAL {patience_minutes} MINUTES"), "kind": F.lit(_GIVES_UP)})
    steps = moves.where(F.col("kind") == _PICKUP).unionByName(leaves.withColumn("day", F.unix_date(F.to_date("instant")).cast("long")))
    in_order = lambda df: df.repartition(*_QUEUE, "day").sortWithinPartitions(*_QUEUE, "day", "instant", "kind", "number")
    summed = in_order(steps).mapInArrow(_sum_up, "taxi_type string, location_id long, day long, add long, low long, high long")
    begins = summed.repartition(*_QUEUE).sortWithinPartitions(*_QUEUE, "day").mapInArrow(_chain, "taxi_type string, location_id long, day long, gone long")
    hired = in_order(steps.join(begins, [*_QUEUE, "day"])).mapInArrow(_play, "taxi_type string, location_id long, hired_at timestamp_ntz, number long")
    return taxis.join(hired, [*_QUEUE, "number"], "left").select(*_QUEUE, F.col("instant").alias("waiting_since"), "hired_at")


def idle_times(trips: DataFrame, patience_minutes: int = 60) -> DataFrame:
    """Per fleet, zone and year: taxis that began to wait, those hired, and their mean wait in minutes."""
    wait = seconds_between(F.col("waiting_since"), F.col("hired_at"))
    return waits(trips, patience_minutes).groupBy(*_QUEUE, F.year("waiting_since").alias("year")).agg(
        F.count(F.lit(1)).alias("dropoffs"), F.count("hired_at").alias("hired"), (F.try_divide(F.sum(wait).cast("double"), F.count("hired_at")) / 60).alias("mean_idle_minutes"))
