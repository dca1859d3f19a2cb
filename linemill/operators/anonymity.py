"""Groups in which no record stands out: number columns coarsened until enough people share each range."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators.checkpoints import materialise, require_checkpoint_dir

#: Groups with at most so many rows are divided in one task.
TASK_ROWS = 200_000


def _best_cut(people: np.ndarray, values: np.ndarray) -> tuple[int, float]:
    """The cut with the most people on its smaller side, and how many these are."""
    _, person = np.unique(people, return_inverse=True)
    least, most = np.full(person.max() + 1, np.inf), np.full(person.max() + 1, -np.inf)
    np.minimum.at(least, person, values)
    np.maximum.at(most, person, values)
    cuts = np.unique(values)[:-1]
    if not len(cuts):
        return 0, 0.0
    below = np.searchsorted(np.sort(least), cuts, "right")
    above = len(least) - np.searchsorted(np.sort(most), cuts, "right")
    smaller = np.minimum(below, above)
    return int(smaller.max()), float(cuts[smaller.argmax()])


def coarsened(df: DataFrame, person: str, same: str, ranges: Sequence[str], k: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add ``<column>_from`` and ``<column>_to`` for each of ``ranges``, shared by at least ``k`` people.

    Rows are divided into groups with one value of ``same``, again and again, where a cut in one of the number columns
    leaves at least ``k`` different people on both sides; of these the most even cut is taken. So ranges of different
    groups don't overlap in all columns, and no group could be divided further. ``from`` and ``to`` are the least and
    the greatest value in the group. A person's rows may fall into several groups. Values of ``same`` with
    fewer than ``k`` people are left out, and so are rows with NULLs in ``person`` or ``ranges``.

    Groups too large for a task are cut by Spark, all at once in each round, from counts of people by value.
    """
    for column in (person, *ranges):
        df = df.where(F.col(column).isNotNull())
    names = df.columns
    df = df.withColumn("_same", F.struct(F.col(same).alias("same")))  # a struct is never NULL, so NULLs join too
    open_ = df.withColumn("_group", F.lit(""))
    group, done = ["_same", "_group"], []
    while True:
        large = open_.groupBy(*group).count().where(F.col("count") > task_rows).select(*group)
        if large.isEmpty():
            done.append(open_)
            break
        require_checkpoint_dir(df)
        large = materialise(large)
        if not done:
            open_ = materialise(open_)  # read several times below
        # there are few large groups: sent to all tasks, they leave rows where they are; a shuffle would put each group into one task
        done.append(open_.join(F.broadcast(large), group, "left_anti"))
        rows = open_.join(F.broadcast(large), group)
        if len(done) == 1:  # later groups have enough people, as their cut left
            enough = rows.groupBy(*group).agg(F.count_distinct(person).alias("people")).where(F.col("people") >= k)
            rows = rows.join(F.broadcast(enough.select(*group)), group)
        cuts = None
        for i, column in enumerate(ranges):
            people = rows.groupBy(*group, person).agg(F.min(column).cast("double").alias("least"), F.max(column).cast("double").alias("most"))
            end = lambda value, low, high: F.struct(F.col(value).alias("cut"), F.lit(low).alias("low"), F.lit(high).alias("high"))
            counts = people.select(*group, F.inline(F.array(end("least", 1, 0), end("most", 0, 1))))
            counts = counts.groupBy(*group, "cut").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))
            up = Window.partitionBy(*group).orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)
            above = F.sum("high").over(Window.partitionBy(*group)) - F.sum("high").over(up)
            smaller = F.least(F.sum("low").over(up), above)
            own = counts.select(*group, F.struct(smaller.alias("people"), F.lit(i).alias("column"), "cut").alias("best"))
            cuts = own if cuts is None else cuts.unionByName(own)
        cuts = cuts.groupBy(*group).agg(F.max("best").alias("best"))
        rows = materialise(rows.join(F.broadcast(cuts), group))
        done.append(rows.where(F.col("best.people") < k).withColumn("_group", F.concat("_group", F.lit("."))).drop("best"))
        value = F.element_at(F.array(*(F.col(c).cast("double") for c in ranges)), F.col("best.column") + 1)
        side = F.when(value <= F.col("best.cut"), "0").otherwise("1")
        open_ = rows.where(F.col("best.people") >= k).withColumn("_group", F.concat("_group", side)).drop("best")

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        """Divide a group as far as it goes, and give its rows the ranges they end in; none if it has too few people."""
        if rows[person].nunique() < k:
            rows = rows[:0]
        who = pd.factorize(rows[person])[0]
        values = [rows[c].to_numpy() for c in ranges]
        todo = [np.arange(len(rows))] if len(rows) else []
        low, high = ([v.copy() for v in values] for _ in range(2))
        while todo:
            own = todo.pop()
            people, cut, at = max((*_best_cut(who[own], v[own].astype(float)), i) for i, v in enumerate(values))
            if people >= k:
                below = values[at][own] <= cut
                todo += [own[below], own[~below]]
                continue
            for v, least, most in zip(values, low, high, strict=True):
                least[own], most[own] = v[own].min(), v[own].max()
        return rows[names].assign(**{f"{c}_from": x for c, x in zip(ranges, low, strict=True)}, **{f"{c}_to": x for c, x in zip(ranges, high, strict=True)})

    schema = df.select(*names, *(F.col(c).alias(f"{c}_{side}") for side in ("from", "to") for c in ranges)).schema
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    final = F.col("_group").endswith(".")  # too large for a task, but not to be divided: only its ranges are needed
    small = whole.where(~final).groupBy(*group).applyInPandas(divide, schema)
    if len(done) == 1:
        return small
    ends = whole.where(final).groupBy(*group).agg(*(f(c).alias(f"{c}_{side}") for side, f in (("from", F.min), ("to", F.max)) for c in ranges))
    return small.unionByName(whole.where(final).join(F.broadcast(ends), group).select(*schema.names))
