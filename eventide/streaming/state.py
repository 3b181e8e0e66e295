"""Per-key state on streams.

``keyed_fold_stream`` runs the same ``KeyedFold`` as the table form
(``eventide.operators.udfs.keyed_fold``) inside
``applyInPandasWithState``: the state of each key lives in Spark's state
store, checkpointed with the query, so a restarted query continues from
the last committed micro-batch.  Within a batch a key's rows are sorted by
the order column before the fold runs; batches must arrive in that order.
State stays as small as the fold keeps it (a count, the last N values).

``start_ordered_collect`` keeps every value of a key in order, for jobs
whose result is the whole history (one list or text per key).  Such state
grows without bound, so it is not held in the state store: each batch
writes its own sorted piece per key to a folder named by its batch id, and
readers join the pieces in batch order.  A batch that runs again replaces
its folder, so a failure and restart neither loses nor repeats a value.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import _parse_datatype_string

from eventide.operators.udfs import KeyedFold


def keyed_fold_stream(stream: DataFrame, key: str, order_col: str, fold: KeyedFold) -> DataFrame:
    """Apply a keyed fold to a stream (append mode, state in the checkpoint)."""
    out_type = _parse_datatype_string(fold.output_schema)
    names = [f.name for f in out_type.fields]

    def run(k: tuple, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(order_col, kind="stable")
        current = json.loads(state.get[0]) if state.exists else fold.initial()
        new_state, out = fold.step(current, pdf)
        state.update((json.dumps(new_state),))
        yield pd.DataFrame(out, columns=names)

    return stream.groupBy(key).applyInPandasWithState(
        run, out_type, "state string", "append", GroupStateTimeout.NoTimeout
    )


def start_ordered_collect(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    key: str,
    order_cols: Sequence[str],
    value: str,
    before_write: Callable[[int], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep every value of each key in order, one piece per micro-batch.

    ``before_write(batch_id)`` runs before a batch is written; tests use it
    to fail a batch on purpose."""
    order = F.struct(*[F.col(c) for c in order_cols])

    def process(batch: DataFrame, batch_id: int) -> None:
        if before_write is not None:
            before_write(batch_id)
        pieces = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col(value).alias("v")))), lambda s: s["v"]).alias("piece")
        )
        pieces.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch={int(batch_id)}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ordered_lists(spark: SparkSession, out_root: str, key: str, out_col: str, count_col: str) -> DataFrame:
    """Per key, all values in order: the pieces joined in batch order."""
    pieces = spark.read.parquet(out_root)
    lists = pieces.groupBy(key).agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("batch", "piece"))), lambda s: s["piece"])).alias(out_col)
    )
    return lists.withColumn(count_col, F.size(out_col).cast("bigint"))


def read_ordered_concat(spark: SparkSession, out_root: str, key: str, out_col: str, count_col: str, separator: str = "") -> DataFrame:
    """Per key, all values joined into one text in order."""
    lists = read_ordered_lists(spark, out_root, key, "_values", count_col)
    return lists.select(key, F.array_join("_values", separator).alias(out_col), count_col)


def enrich_each_batch(
    stream: DataFrame,
    load_dimension: Callable[[SparkSession], DataFrame],
    key: str,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Join every micro-batch to the dimension as it stands when the batch
    runs, so changes between batches are picked up.  The current dimension
    is small by construction (one row per key) and is broadcast when its
    measured size allows."""
    from eventide.operators.joins import enrich_latest

    def process(batch: DataFrame, batch_id: int) -> None:
        write(enrich_latest(batch, load_dimension(batch.sparkSession), key), batch_id)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
