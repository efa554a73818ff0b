"""Keyed upsert of any number of deliveries at once.

The result equals merging the deliveries one by one in (timestamp, id) order. Each stored row records which
deliveries wrote it, so the result is the same if they arrive late, twice or in different batches. This
idempotency lets batch loads be rerun and streams be resumed without extra state.

Timestamps and ids are comparable only within one *channel*, such as uploads or the archive. A delivery always
overwrites rows written through another channel, as well as rows that predate all deliveries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from crosstally.operators.crowds import (
    ROWS_PER_TASK,
    repartition_by_size,
    has_skewed_group,
    split_skewed_rows,
)
from crosstally.operators.joins import (
    join_null_safe,
    fits_broadcast,
    prevent_large_broadcast,
)
from crosstally.operators.year_masks import YEARS_PER_BLOCK, year_block
from crosstally.storage.scratch import materialize

UPDATED_AT = "upload_timestamp_utc"
UPDATED_BY = "updated_by"
UPDATED_VIA = "updated_via"
INSERTED_AT = "inserted_at"
INSERTED_BY = "inserted_by"

# Rows sorted per task in a large merge. Measured in rows because compressed size is a poor proxy for memory use.
SORTED_PER_TASK = 2_000_000


@dataclass(frozen=True)
class MergeRule:
    """Configuration for upserting staged rows into a table.

    ``delivery_id`` names the staged column that identifies a delivery within the ``channel``. ``labels`` are set when
    a key is inserted and never updated; all other columns are overwritten on a match, even with null. The last of
    the ``keys`` is ``year``, and those before it identify a series.
    """

    table: str
    schema: StructType
    keys: tuple[str, ...]
    delivery_id: str
    channel: str
    labels: tuple[str, ...] = ()

    @property
    def payload(self) -> list[str]:
        """All stored non-key columns."""
        return [name for name in self.stored_schema.names if name not in self.keys]

    @property
    def measures(self) -> list[str]:
        """The delivered columns that are overwritten on a match."""
        return [
            name
            for name in self.schema.names
            if name not in (*self.keys, *self.labels, UPDATED_AT)
        ]

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus audit columns, which are null in rows that predate all deliveries."""
        audit_fields = [
            StructField(UPDATED_BY, LongType()),
            StructField(UPDATED_VIA, StringType()),
        ]
        if self.labels:
            audit_fields += [
                StructField(INSERTED_AT, TimestampType()),
                StructField(INSERTED_BY, LongType()),
            ]
        return StructType([*self.schema, *audit_fields])


def compute_net_changes(
    staged: DataFrame, rule: MergeRule, *partition_cols: str
) -> DataFrame:
    """Deduplicate to one row per key, with the measures of its latest delivery and the labels of its earliest.

    Uses an aggregate rather than a window, so frequently resent keys are reduced before the shuffle. Input already
    partitioned using the extra ``partition_cols``, which must be derived from the key, needs no shuffle.
    """
    agg_exprs = {
        "last": F.max(
            F.struct(
                UPDATED_AT, F.col(rule.delivery_id).alias(UPDATED_BY), *rule.measures
            )
        )
    }
    if rule.labels:
        audit_cols = F.col(UPDATED_AT).alias(INSERTED_AT), F.col(
            rule.delivery_id
        ).alias(INSERTED_BY)
        agg_exprs["first"] = F.min(F.struct(*audit_cols, *rule.labels))
    deduped = staged.groupBy(*rule.keys, *partition_cols).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return deduped.select(
        *rule.keys,
        *(f"{name}.*" for name in agg_exprs),
        F.lit(rule.channel).alias(UPDATED_VIA),
    )


def materialize_net_changes(staged: DataFrame, rule: MergeRule) -> DataFrame:
    """Materialize the result of :func:`compute_net_changes` so that Spark knows its size.

    The aggregate sorts a task's entire input, and one split of a compressed file can hold many millions of rows. So a
    large batch is first repartitioned into fixed-size partitions, except for skewed series that would overload one.
    """
    count = staged.count()
    if count <= SORTED_PER_TASK:
        return materialize(compute_net_changes(staged, rule))
    non_skewed, skewed = split_skewed_rows(staged, rule.keys[:-1], ROWS_PER_TASK)
    changes = compute_net_changes(
        _repartition_by_series(non_skewed, rule, count), rule, "block"
    )
    return materialize(
        changes
        if skewed is None
        else changes.unionByName(compute_net_changes(skewed, rule))
    )


def merge_rows(target: DataFrame, staged: DataFrame, rule: MergeRule) -> DataFrame:
    """Return ``target`` with ``staged`` upserted. Nothing is deleted, and all duplicates of a key are updated."""
    return apply_changes(target, materialize_net_changes(staged, rule), rule)


def apply_changes(target: DataFrame, changes: DataFrame, rule: MergeRule) -> DataFrame:
    """Upsert the result of :func:`materialize_net_changes`, with the semantics of :func:`merge_rows`.

    A small batch is broadcast, so only the matched keys of the target are shuffled. A large one is sorted together
    with the target, unless that would send too many duplicates of a target key to one task.
    """
    missing_cols = {
        c.name: F.lit(None).cast(c.dataType)
        for c in rule.stored_schema
        if c.name not in target.columns
    }
    target = target.withColumns(missing_cols).select(*rule.keys, *rule.payload)
    can_broadcast = fits_broadcast(changes)
    if can_broadcast or has_skewed_group(
        target, rule.keys, ROWS_PER_TASK // YEARS_PER_BLOCK
    ):
        return _merge_by_joins(target, changes, rule, can_broadcast)
    return _merge_by_sorting(target, changes, rule)


def _merge_by_joins(
    target: DataFrame, changes: DataFrame, rule: MergeRule, can_broadcast: bool
) -> DataFrame:
    """Upsert using joins. AQE splits skewed keys in the update join, and the insert join sees only distinct keys."""
    keys = list(rule.keys)
    incoming = changes.withColumnsRenamed(
        {name: f"sent_{name}" for name in rule.payload}
    )
    if can_broadcast:
        existing_keys = target.select(keys).join(changes, keys, "left_semi").distinct()
    else:
        # Keys compress so well that Spark would consider tens of millions of them small enough to broadcast.
        existing_keys = target.select(keys).distinct().hint("merge")
        incoming = prevent_large_broadcast(incoming)
    return _apply_updates(
        join_null_safe(target, incoming, keys, "left"), rule
    ).unionByName(changes.join(existing_keys, keys, "left_anti"))


def _merge_by_sorting(
    target: DataFrame, changes: DataFrame, rule: MergeRule
) -> DataFrame:
    """Upsert using a union and a window, shuffling each row once."""
    combined = target.withColumn("is_stored", F.lit(True)).unionByName(
        changes.withColumn("is_stored", F.lit(False))
    )
    key_window = Window.partitionBy(*rule.keys, "block")
    is_stored = F.col("is_stored")
    incoming = F.first(F.when(~is_stored, F.struct(*rule.payload)), ignorenulls=True)
    with_changes = (
        _repartition_by_series(combined, rule, combined.count())
        .withColumns(
            {
                "sent": incoming.over(key_window),
                "is_known": F.bool_or(is_stored).over(key_window),
            }
        )
        .filter(is_stored | ~F.col("is_known"))
    )
    return _apply_updates(
        with_changes.selectExpr(
            "*", *(f"sent.{name} AS sent_{name}" for name in rule.payload)
        ),
        rule,
    )


def _repartition_by_series(df: DataFrame, rule: MergeRule, count: int) -> DataFrame:
    """Repartition ``count`` rows by series and year ``block``, co-locating similar rows so that they compress well."""
    # Keep the columns that vary by year adjacent, so the rest of a row compresses as one repeat of the previous row.
    yearly_cols = [*(name for name, dtype in df.dtypes if dtype == "double"), "year"]
    reordered = df.select(
        *df.drop(*yearly_cols).columns, *yearly_cols, year_block().alias("block")
    )
    return repartition_by_size(
        reordered, [*rule.keys[:-1], "block"], count, SORTED_PER_TASK
    )


def _apply_updates(df: DataFrame, rule: MergeRule) -> DataFrame:
    """Update each row from its ``sent_`` columns, which are null if it has no incoming change."""
    is_outdated = f"{UPDATED_VIA} <=> sent_{UPDATED_VIA} AND {_is_older_delivery_sql(UPDATED_AT, UPDATED_BY)}"
    is_latest = f"sent_{UPDATED_BY} IS NOT NULL AND NOT ({is_outdated})"
    is_earliest = _is_older_delivery_sql(INSERTED_AT, INSERTED_BY)

    def merge_column_sql(name: str) -> str:
        should_update = (
            is_earliest
            if name in (*rule.labels, INSERTED_AT, INSERTED_BY)
            else is_latest
        )
        return f"if({should_update}, sent_{name}, {name}) AS {name}"

    return df.selectExpr(*rule.keys, *map(merge_column_sql, rule.payload))


def _is_older_delivery_sql(ts_col: str, id_col: str) -> str:
    """Build a SQL predicate for whether the incoming delivery precedes the stored one; null if none is recorded."""
    return f"(sent_{ts_col} < {ts_col} OR sent_{ts_col} = {ts_col} AND sent_{id_col} < {id_col})"
