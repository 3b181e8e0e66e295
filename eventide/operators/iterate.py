"""Feedback loops: rows go round a step until they leave or hit a limit.

``iterate`` is the general loop: each round applies a step to the rows
still looping, emits the rows the step lets go, and cuts the plan's
lineage with a reliable checkpoint every few rounds so the plan does not
grow with the number of rounds.  It stops as soon as no row loops.

``strip_prefix_words`` is the loop "remove a leading prefix word followed
by one space, then go round again" in closed form: one regular expression
finds the whole run of leading prefix words, so every row is finished in a
single pass, however many rounds it would take.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_prefix_words(
    df: DataFrame,
    words: Sequence[str],
    max_rounds: int = 100,
    value_col: str = "value",
) -> DataFrame:
    """Remove leading ``word + ' '`` repeatedly, at most ``max_rounds`` times.

    Adds ``rounds`` (removals done) and ``finished`` (false only when the
    limit stopped a row that would have gone round again).
    """
    alt = "|".join(re.escape(w) for w in words)
    v = F.col(value_col)
    run = F.regexp_extract(v, f"^(?:(?:{alt}) )*+", 0)
    k = F.coalesce(F.size(F.split(run, " ")) - 1, F.lit(0))
    capped = F.regexp_replace(v, f"^(?:(?:{alt}) ){{{int(max_rounds)}}}", "")
    rest = F.when(k <= max_rounds, F.substring(v, F.length(run) + 1, 1 << 30)).otherwise(capped)
    return df.withColumns(
        {
            value_col: F.when(v.isNull(), v).otherwise(rest),
            "rounds": F.least(k, F.lit(max_rounds)).cast("int"),
            "finished": k <= max_rounds,
        }
    )


def unfinished(df: DataFrame) -> DataFrame:
    """Rows the round limit stopped (returned apart from the finished ones)."""
    return df.filter(~F.col("finished"))


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    again: Callable[[DataFrame], Column],
    max_rounds: int = 100,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Run ``step`` on looping rows until ``again`` is false for all of them
    or ``max_rounds`` rounds have run.

    Adds ``rounds`` and ``finished``.  Lineage is cut with ``checkpoint()``
    (written to the shared ``spark.checkpoint.dir``) every
    ``checkpoint_every`` rounds.
    """
    looping = df.withColumn("rounds", F.lit(0)).withColumn("_again", again(df))
    done = looping.filter(~F.col("_again")).withColumn("finished", F.lit(True)).drop("_again")
    looping = looping.filter(F.col("_again")).drop("_again")
    for i in range(1, max_rounds + 1):
        stepped = step(looping).withColumn("rounds", F.col("rounds") + 1)
        stepped = stepped.withColumn("_again", again(stepped))
        if i % checkpoint_every == 0:
            stepped = stepped.checkpoint()
        done = done.unionByName(stepped.filter(~F.col("_again")).withColumn("finished", F.lit(True)).drop("_again"))
        looping = stepped.filter(F.col("_again")).drop("_again")
        if looping.isEmpty():
            return done
    return done.unionByName(looping.withColumn("finished", F.lit(False)))
