"""JDBC table sinks: keyed upsert and exactly-once append.

Rows go from the executors to a staging table through Spark's JDBC
writer; one set-based statement then moves them into the target.  The
statement is generated from the key and value columns:

* ``upsert_statement`` - standard ``MERGE`` (or MySQL's
  ``INSERT ... ON DUPLICATE KEY UPDATE``) from staging into the target;
* ``ledger_statement`` - copy a micro-batch and record its
  ``(query_id, batch_id)`` in a ledger table, skipping a recorded batch.

The statement runs once per batch as the session-initialising statement of
a one-row JDBC read, so no driver-side connection handling is needed.
Credentials and locations come from the caller.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def upsert_statement(target: str, staging: str, key: Sequence[str], values: Sequence[str], dialect: str = "standard") -> str:
    """The statement that inserts new keys and overwrites existing ones."""
    cols = [*key, *values]
    if dialect == "mysql":
        updates = ", ".join(f"{v} = VALUES({v})" for v in values)
        return f"INSERT INTO {target} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    sets = ", ".join(f"{v} = s.{v}" for v in values)
    ins = ", ".join(cols)
    vals = ", ".join(f"s.{c}" for c in cols)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({ins}) VALUES ({vals})"
    )


def ledger_statement(target: str, staging: str, ledger: str, columns: Sequence[str], query_id: str, batch_id: int) -> str:
    """Copy a staged batch unless the ledger already records it, and record it."""
    cols = ", ".join(columns)
    guard = f"NOT EXISTS (SELECT 1 FROM {ledger} WHERE query_id = '{query_id}' AND batch_id = {int(batch_id)})"
    return (
        f"INSERT INTO {target} ({cols}) SELECT DISTINCT {cols} FROM {staging} WHERE {guard}; "
        f"INSERT INTO {ledger} (query_id, batch_id) SELECT '{query_id}', {int(batch_id)} FROM {staging} WHERE {guard} FETCH FIRST 1 ROWS ONLY"
    )


def _run_statement(spark, url: str, statement: str, props: Mapping[str, str]) -> None:
    reader = spark.read.format("jdbc").option("url", url).option("query", "SELECT 1 AS one")
    for k, v in props.items():
        reader = reader.option(k, v)
    reader.option("sessionInitStatement", statement).load().collect()


def upsert(
    df: DataFrame,
    url: str,
    target: str,
    key: Sequence[str],
    props: Mapping[str, str] | None = None,
    retries: int = 3,
    dialect: str = "standard",
) -> None:
    """Upsert rows (one per key) into ``target``, retrying a failed write."""
    props = dict(props or {})
    staging = f"{target}_staging"
    values = [c for c in df.columns if c not in key]
    statement = upsert_statement(target, staging, key, values, dialect)
    for attempt in range(1, retries + 1):
        try:
            df.write.format("jdbc").option("url", url).option("dbtable", staging).options(**props).mode("overwrite").save()
            _run_statement(df.sparkSession, url, statement, props)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(attempt)


def append_exactly_once(
    batch: DataFrame,
    batch_id: int,
    url: str,
    target: str,
    ledger: str,
    query_id: str,
    props: Mapping[str, str] | None = None,
) -> None:
    """``foreachBatch`` body: stage the batch (with its unique row ids, so a
    retried task's duplicate rows collapse) and commit it under the ledger."""
    props = dict(props or {})
    staging = f"{target}_staging"
    batch.write.format("jdbc").option("url", url).option("dbtable", staging).options(**props).mode("overwrite").save()
    _run_statement(batch.sparkSession, url, ledger_statement(target, staging, ledger, batch.columns, query_id, batch_id), props)
