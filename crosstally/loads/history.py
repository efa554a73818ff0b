"""Reports on how deliveries change the target tables over time. The merged tables do not retain this history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.operators.joins import join_null_safe
from crosstally.operators.merge import UPDATED_AT, MergeRule, compute_net_changes
from crosstally.operators.ordered import link_versions
from crosstally.storage.scratch import materialize

# Half a unit in the last reported decimal place. Smaller changes do not count as revisions.
MIN_VALUE_CHANGE = 0.00005


def build_revision_history(staged: DataFrame, rule: MergeRule) -> DataFrame:
    """Return every delivered version of each key with its validity period and change from the previous version."""
    versions = link_versions(
        staged, rule.keys, [UPDATED_AT, rule.delivery_id], carry=[UPDATED_AT, "value"]
    )
    return versions.select(
        *rule.keys,
        "version",
        rule.delivery_id,
        "value",
        F.col(UPDATED_AT).alias("valid_from"),
        F.col(f"next.{UPDATED_AT}").alias("valid_to"),
        (F.col("value") - F.col("previous.value")).alias("revision"),
    )


def build_merge_report(
    stored: DataFrame, staged: DataFrame, rule: MergeRule
) -> DataFrame:
    """Count the inserts, updates and value-changing updates of each delivery when merged in order.

    All stored rows for a key are aggregated into one version with a null timestamp, which sorts before any delivery.
    A new value differs from at least one stored value if and only if it differs from their minimum or maximum.
    """
    value = F.col("value")
    baseline = stored.groupBy(*rule.keys).agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.bool_or(value.isNull()).alias("has_null"),
    )
    order_by = [UPDATED_AT, rule.delivery_id]
    incoming = staged.select(
        *rule.keys,
        *order_by,
        value.alias("low"),
        value.alias("high"),
        value.isNull().alias("has_null"),
    )
    versions = link_versions(
        incoming.unionByName(baseline, allowMissingColumns=True),
        rule.keys,
        order_by,
        carry=["low", "high", "has_null"],
    )
    max_diff = F.greatest(
        F.abs(F.col("low") - F.col("previous.low")),
        F.abs(F.col("high") - F.col("previous.high")),
    )
    is_changed = F.when(F.col("has_null"), F.isnotnull("previous.low")).otherwise(
        F.col("previous.has_null") | (max_diff > MIN_VALUE_CHANGE)
    )
    return (
        versions.filter(F.isnotnull(rule.delivery_id))
        .groupBy(rule.delivery_id)
        .agg(
            F.count_if(F.col("version") == 1).alias("inserted"),
            F.count_if(F.col("version") > 1).alias("updated"),
            F.count_if(is_changed).alias("changed"),
        )
    )


def with_current_row_counts(
    deliveries: DataFrame, staged: DataFrame, rule: MergeRule
) -> DataFrame:
    """Add each delivery's count of rows that are still current, and flag it as ``superseded`` if there are none."""
    current_counts = (
        staged.groupBy(*rule.keys)
        .agg(
            F.max(F.struct(UPDATED_AT, rule.delivery_id))[rule.delivery_id].alias(
                rule.delivery_id
            )
        )
        .groupBy(rule.delivery_id)
        .agg(F.count("*").alias("rows_in_force"))
    )
    return deliveries.join(current_counts, rule.delivery_id, "left").withColumns(
        {
            "rows_in_force": F.zeroifnull("rows_in_force"),
            "superseded": F.isnull("rows_in_force"),
        }
    )


def find_label_conflicts(
    stored: DataFrame, staged: DataFrame, rule: MergeRule
) -> DataFrame:
    """Find series whose incoming labels differ from those in the merged table. A merge never updates labels."""
    keys, series_key = list(rule.keys), rule.keys[0]
    # Few series have more than one set of labels, and only those need to be joined by year.
    series_labels = (
        stored.select(series_key, *rule.labels)
        .unionByName(staged.select(series_key, *rule.labels))
        .distinct()
    )
    relabelled = materialize(
        series_labels.groupBy(series_key).count().filter("count > 1")
    )
    stored, staged = (
        join_null_safe(df, relabelled, [series_key], "left_semi")
        for df in (stored, staged)
    )

    stored_labels = stored.select(*keys, *rule.labels).distinct()
    new_labels = (
        compute_net_changes(staged, rule)
        .join(stored_labels, keys, "left_anti")
        .select(stored_labels.columns)
    )
    target_aliases = {name: f"kept_{name}" for name in rule.labels}
    source_aliases = {name: f"sent_{name}" for name in rule.labels}
    target_labels = stored_labels.unionByName(new_labels).withColumnsRenamed(
        target_aliases
    )
    return (
        join_null_safe(staged.withColumnsRenamed(source_aliases), target_labels, keys)
        .filter(F.array(*target_aliases.values()) != F.array(*source_aliases.values()))
        .groupBy(series_key, *target_aliases.values(), *source_aliases.values())
        .agg(
            F.count_distinct("year").alias("years"),
            F.count_distinct(rule.delivery_id).alias("requests"),
            F.max(UPDATED_AT).alias("last_sent_at"),
        )
    )
