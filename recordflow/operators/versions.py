"""Selecting the current version of each document from a save history.

The current version of a key is its row with the greatest ``saved_at``, ties broken
by the greatest body in code point order; exact repeats are one version. This is
``max`` over a struct, which is associative and commutative, so arrival order and
batch boundaries never matter and partial aggregation applies on the map side.

Partial aggregation leaves one winner per key and task to shuffle, so a very hot key
does not land in one task. Only where versions are counted does a step come before: the
distinct versions ``(key, saved_at, body)`` are formed, shuffled on all three
columns (a hot key's versions spread over many tasks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from recordflow.workspace import shared_dir, shuffle_partitions


def latest_versions(
    df: DataFrame,
    key: str = "doc_id",
    time: str = "saved_at",
    body: str = "body",
    carry: tuple[str, ...] = ("coll",),
    count_versions: str | None = "n_versions",
) -> DataFrame:
    """One row per ``key``: the current version's columns and, optionally, how many versions it had."""
    winner = F.max(F.struct(F.col(time), F.col(body), *[F.col(c) for c in carry])).alias("_win")
    if count_versions:
        # Distinct versions first: a hot key's spread over many tasks, and repeats are one version.
        versions = df.groupBy(key, time, body).agg(*[F.max(c).alias(c) for c in carry]) if carry else df.select(key, time, body).distinct()
        latest = versions.groupBy(key).agg(winner, F.count(F.lit(1)).alias(count_versions))
    else:
        latest = df.groupBy(key).agg(winner)
    columns = [F.col(key)] + [F.col(f"_win.{c}").alias(c) for c in carry] + [F.col(f"_win.{time}").alias(time), F.col(f"_win.{body}").alias(body)]
    if count_versions:
        columns.append(F.col(count_versions))
    return latest.select(*columns)


def frequent_keys(rows: DataFrame, key: str) -> list:
    """Every value of ``key`` with more than a quarter of the rows of an average task, and perhaps some rarer ones.

    One pass over the column finds them. The list has at most four values per shuffle
    partition, however many rows there are. Keys left out of it can each be held in one task.
    """
    # Spark looks for no share below 1e-4.
    share = max(1 / (4 * shuffle_partitions(rows.sparkSession)), 1e-4)
    return list(rows.where(F.col(key).isNotNull()).freqItems([key], share).first()[0] or [])


def with_neighbours(
    versions: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    partitions: int | None = None,
    whole_keys: bool = False,
) -> DataFrame:
    """Add each row's rank within its key and its neighbours' ``values``, in ``order``.

    ``versions`` holds one row per ``(key, *order)``. Adds ``_version`` (1 for the
    first row of a key), ``_has_prev`` and ``_has_next``, and ``_prev_<v>`` and
    ``_next_<v>`` for every column ``v`` in ``values``.

    A window over each key would put a very hot key in one task. Instead the rows
    are range-partitioned on ``(key, *order)``, which cuts a hot key into
    consecutive chunks of about equal size, one per range partition. Ranks and
    neighbours are computed within each ``(key, chunk)``; a small table with one
    row per chunk (its first and last row and its size) supplies the neighbours
    across chunk edges and the count of earlier rows. Range boundaries come from
    sampling, so the chunked rows are checkpointed once (to the shared checkpoint
    folder) and both uses read the same chunks.

    With ``whole_keys`` each key is held in one task after all, which suits keys that
    ``frequent_keys`` leaves out. Rows already partitioned by ``key`` are then not moved.
    """
    if whole_keys:
        in_key = Window.partitionBy(key).orderBy(*order)
        return versions.where(F.col(key).isNotNull()).select(
            *versions.columns,
            F.row_number().over(in_key).cast("bigint").alias("_version"),
            F.lag(F.lit(True), 1, False).over(in_key).alias("_has_prev"),
            F.lead(F.lit(True), 1, False).over(in_key).alias("_has_next"),
            *[F.lag(v).over(in_key).alias(f"_prev_{v}") for v in values],
            *[F.lead(v).over(in_key).alias(f"_next_{v}") for v in values],
        )
    spark = versions.sparkSession
    shared_dir(spark)
    n = partitions or shuffle_partitions(spark)
    ranged = versions.repartitionByRange(n, key, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()

    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    local = ranged.select(
        *ranged.columns,
        F.row_number().over(in_chunk).alias("_position"),
        *[F.lag(v).over(in_chunk).alias(f"_lag_{v}") for v in values],
        *[F.lead(v).over(in_chunk).alias(f"_lead_{v}") for v in values],
    )
    edge = [*order, *[v for v in values if v not in order]]
    chunks = ranged.groupBy(key, "_chunk").agg(
        F.min(F.struct(*edge)).alias("_first"),
        F.max(F.struct(*edge)).alias("_last"),
        F.count(F.lit(1)).alias("_size"),
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    bounds = chunks.select(
        key,
        "_chunk",
        "_size",
        F.lag("_last").over(across).alias("_prev_chunk"),
        F.lead("_first").over(across).alias("_next_chunk"),
        F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    joined = local.join(bounds, [key, "_chunk"])
    first, last = F.col("_position") == 1, F.col("_position") == F.col("_size")
    return joined.select(
        *versions.columns,
        (F.col("_before") + F.col("_position")).cast("bigint").alias("_version"),
        (~first | F.col("_prev_chunk").isNotNull()).alias("_has_prev"),
        (~last | F.col("_next_chunk").isNotNull()).alias("_has_next"),
        *[F.when(first, F.col("_prev_chunk").getField(v)).otherwise(F.col(f"_lag_{v}")).alias(f"_prev_{v}") for v in values],
        *[F.when(last, F.col("_next_chunk").getField(v)).otherwise(F.col(f"_lead_{v}")).alias(f"_next_{v}") for v in values],
    )


def version_history(
    df: DataFrame,
    key: str = "doc_id",
    time: str = "saved_at",
    body: str = "body",
    carry: tuple[str, ...] = ("coll",),
    partitions: int | None = None,
) -> DataFrame:
    """Every distinct version of every key in save order, with the span it was current.

    Returns the key, the ``carry`` columns, ``version`` (1 for the first save), ``time``
    renamed ``valid_from``, ``valid_to`` (the next version's time, null for the
    current one), ``is_current`` and the body. Versions are ordered by
    ``(time, body)``; a very hot key is split across tasks (see ``with_neighbours``).
    """
    versions = df.groupBy(key, time, body).agg(*[F.max(c).alias(c) for c in carry]) if carry else df.select(key, time, body).distinct()
    linked = with_neighbours(versions, key, [time, body], [time], partitions)
    return linked.select(
        key,
        *carry,
        F.col("_version").alias("version"),
        F.col(time).alias("valid_from"),
        F.col(f"_next_{time}").alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"),
        body,
    )


def name_changes(
    df: DataFrame,
    name: Column,
    key: str = "doc_id",
    time: str = "saved_at",
    body: str = "body",
    carry: tuple[str, ...] = ("coll",),
    partitions: int | None = None,
) -> DataFrame:
    """Versions whose ``name`` differs from the version before them, null compared as a value.

    ``name`` is a Column computed from a version's row (for documents, the name read
    from the body). Returns the key, the ``carry`` columns, ``changed_at`` (the time
    of the version with the new name), ``old_name`` and ``new_name``.
    """
    versions = df.groupBy(key, time, body).agg(*[F.max(c).alias(c) for c in carry]) if carry else df.select(key, time, body).distinct()
    named = versions.withColumn("_name", name)
    linked = with_neighbours(named, key, [time, body], ["_name"], partitions)
    changed = linked.where(F.col("_has_prev") & ~F.col("_name").eqNullSafe(F.col("_prev__name")))
    return changed.select(
        key,
        *carry,
        F.col(time).alias("changed_at"),
        F.col("_prev__name").alias("old_name"),
        F.col("_name").alias("new_name"),
    )


def stale_rows(
    snapshot: DataFrame,
    history: DataFrame,
    key: str = "doc_id",
    time: str = "saved_at",
    body: str = "body",
) -> DataFrame:
    """Rows of a keyed snapshot that a newer save in ``history`` would replace.

    ``snapshot`` holds one row per key with its ``time`` and ``body``; ``history`` is
    the save history. A snapshot row is stale when the key's current version in the
    history is greater by ``(time, body)``. Returns the snapshot row's columns plus
    ``newer_saved_at``, the time of that current version.

    The history is first reduced to one current version per key (see
    ``latest_versions``, which spreads a hot key), so the join that follows has one
    row per key on each side and no key can dominate a task.
    """
    current = latest_versions(history.select(key, time, body), key, time, body, carry=(), count_versions=None)
    newer = current.select(key, F.struct(time, body).alias("_newest"))
    joined = snapshot.join(newer, key)
    return joined.where(F.col("_newest") > F.struct(F.col(time), F.col(body))).select(
        *snapshot.columns, F.col("_newest").getField(time).alias(f"newer_{time}")
    )
