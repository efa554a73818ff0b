"""Write a load's output: the target table and the logs that record each delivery's outcome."""

from pyspark.sql import DataFrame

from crosstally.operators.joins import prevent_large_broadcast
from crosstally.operators.merge import (
    MergeRule,
    apply_changes,
    merge_rows,
    materialize_net_changes,
)
from crosstally.storage.logs import KeyedLog
from crosstally.storage.scratch import materialize
from crosstally.storage.versioned import Snapshot, VersionedTable
from crosstally.storage.warehouse import Layer, Warehouse
from crosstally.workspace import Workspace


def create_if_absent(
    workspace: Workspace, rule: MergeRule, seed_path: str | None = None
) -> VersionedTable:
    """Return the target table, creating it with the declared schema if absent. Never overwrites an existing table."""
    table = workspace.warehouse.table(Layer.SOURCES, rule.table, bucket_by=rule.keys[0])
    if not table.exists():
        table.create(rule.stored_schema, seed_path)
    return table


def merge_into_target(workspace: Workspace, staged: DataFrame, rule: MergeRule) -> None:
    """Upsert staged rows into the target, which is seeded from the table in the data directory if there is one.

    Blocks until the new version is written. If the write fails, the previous version remains current.
    """
    table = create_if_absent(workspace, rule, workspace.supplied_path(rule.table))
    changes = materialize_net_changes(staged, rule)
    table.rewrite(changes, lambda stored: apply_changes(stored, changes, rule))
    workspace.register(rule.table)


def merge_with_retractions(
    workspace: Workspace, accepted: DataFrame, deliveries: DataFrame, rule: MergeRule
) -> None:
    """Upsert the ``accepted`` rows of ``deliveries``, and retract previously accepted deliveries that are now rejected.

    Accepted rows are recorded in a log. Keys affected by a retraction are rebuilt from the table in the data directory
    and the remaining log entries. The steps are ordered so that the call is safe to retry after a failure at any point.
    """
    log = KeyedLog(
        workspace.warehouse, Layer.LOADING, f"{rule.table}_accepted", rule.delivery_id
    )
    keys = list(rule.keys)
    if log.exists():
        rejected = materialize(
            deliveries.join(
                accepted.select(rule.delivery_id).distinct(),
                rule.delivery_id,
                "left_anti",
            )
        )
        retracted_keys = materialize(log.read(rejected).select(keys).distinct())
        if not retracted_keys.isEmpty():
            seed_path = workspace.supplied_path(rule.table)
            seed_rows = Snapshot(rule.schema, {0: seed_path} if seed_path else {}).read(
                workspace.spark
            )
            remaining = log.read().join(rejected, rule.delivery_id, "left_anti")
            key_filter = prevent_large_broadcast(retracted_keys)
            affected = (
                materialize(df.join(key_filter, keys, "left_semi"))
                for df in (seed_rows, remaining)
            )
            rebuilt = merge_rows(*affected, rule)
            table = create_if_absent(workspace, rule, seed_path)
            table.rewrite(
                retracted_keys,
                lambda stored: stored.join(key_filter, keys, "left_anti").unionByName(
                    rebuilt
                ),
            )
    log.record(accepted, deliveries)
    merge_into_target(workspace, accepted, rule)


def record(
    warehouse: Warehouse, log_name: str, entries: DataFrame, deliveries: DataFrame
) -> None:
    """Write ``entries`` to a log, replacing existing entries for ``deliveries``, a DataFrame of delivery keys."""
    KeyedLog(warehouse, Layer.LOADING, log_name, *deliveries.columns).record(
        entries, deliveries
    ).publish()
