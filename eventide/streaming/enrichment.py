"""Events enriched as of their arrival, from a stream of events and one of updates.

One query reads both streams.  An event waits until an update has arrived that
is later than the event: by then every update that it may see is there.  So
neither the cut into micro-batches nor one stream running ahead of the other
changes a row.  Each stream must bring its own rows in order of time.

Each batch writes the ``rows`` that are final, the events still ``waiting``,
and the ``updates`` that later events can need: the last one of each key as of
the newest event, and all after it.  The checkpoint lies under the same root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import enrich_as_of
from eventide.streaming import batches


def start(
    events: DataFrame,
    updates: DataFrame,
    root: str,
    key: str,
    time_col: str,
    order_col: str,
    values: Sequence[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start enriching ``events`` with ``values`` of the update of the same key
    that came last, by ``time_col`` (a timestamp) and ``order_col``."""
    event, update = F.struct(*events.columns).alias("event"), F.struct(*updates.columns).alias("update")
    no_event, no_update = (
        F.lit(None).cast(df.select(side).schema[0].dataType).alias(name)
        for df, side, name in ((events, event, "event"), (updates, update, "update"))
    )
    both = events.select(event, no_update).unionByName(updates.select(no_event, update))
    micros = F.unix_micros(time_col)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            new_events = batch.filter("event is not null").select("event.*")
            known = batch.filter("update is not null").select("update.*")
            waiting = new_events
            if batch_id:
                waiting = waiting.unionByName(batches.read(spark, root, "waiting", batch_id - 1))
                known = known.unionByName(batches.read(spark, root, "updates", batch_id - 1))
            last_update = known.agg(F.max(micros)).first()[0]
            newest = batches.latest(batches.clock_before(spark, root, batch_id), new_events.agg(F.max(micros)).first()[0])

            final = F.coalesce(micros < F.lit(last_update).cast("bigint"), F.col(time_col).isNull())
            batches.write(enrich_as_of(waiting.filter(final), known, key, time_col, order_col, values), root, "rows", batch_id)
            batches.write(waiting.filter(~final), root, "waiting", batch_id)
            past = F.coalesce(micros <= F.lit(newest).cast("bigint"), F.lit(False))
            current = known.filter(past).groupBy(key).agg(F.max_by(F.struct(*known.columns), F.struct(time_col, order_col)).alias("last"))
            batches.write(current.select("last.*").unionByName(known.filter(~past)), root, "updates", batch_id)
            batches.write_clock(spark, root, batch_id, newest)
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_enriched(spark: SparkSession, root: str, key: str, time_col: str, order_col: str, values: Sequence[str]) -> DataFrame:
    """Every event once.  Those still waiting show the updates known so far."""
    last = batches.last_done(spark, root)
    waiting, known = (batches.read(spark, root, part, last) for part in ("waiting", "updates"))
    return batches.read_done(spark, root, "rows").unionByName(enrich_as_of(waiting, known, key, time_col, order_col, values))
