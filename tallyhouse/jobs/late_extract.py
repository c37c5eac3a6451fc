"""Repair an SCD2 history when an extract arrives after later days have been loaded."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import LoadError
from tallyhouse.jobs.dimensions import get_release_load_days
from tallyhouse.operators.scd2 import (
    VALID_FROM,
    VALID_UNTIL,
    Scd2,
    apply_changes,
    detect_changes,
    diff_history,
    compute_version_changes,
)
from tallyhouse.operators.skew import distinct_semi_join
from tallyhouse.plans.dimensions import Dimension
from tallyhouse.sinks.releases import Draft, Release, ReleaseStore
from tallyhouse.sinks.scratch import Scratch
from tallyhouse.sources import Sources


def apply_late_extract(
    sources: Sources, store: ReleaseStore, dimension: Dimension, day: date
) -> DataFrame:
    """Rebuild a history as if the extract for ``day`` had arrived in order.

    Only keys whose late row differs from the version stored for that day are rebuilt, and only from
    that day on, so the later extracts must still be readable. Folders of expired versions are rewritten
    only if they contain a changed version. Returns the corrections from :func:`diff_history`. Reapplying
    an extract finds no corrections and publishes nothing.
    """
    rule = dimension.rule
    latest_release = store.latest()
    if type(rule) is not Scd2 or latest_release.tables.keys() != {dimension.name}:
        raise LoadError(
            "Only a plain history in a store of its own can be repaired; reload any other"
        )
    loaded_days = _get_all_loaded_days(latest_release)
    later_days = {loaded_day for loaded_day in loaded_days if loaded_day > day}
    replay_days = sources.on_days([day, *later_days]).extract_days(dimension.reads)
    if missing_days := later_days.difference(replay_days):
        raise LoadError(
            f"Cannot repair {dimension.name}: the extract of {min(missing_days)} is gone"
        )

    key_cols = [*rule.key]
    scratch = Scratch(sources.spark, "repair")
    history_df = latest_release.read(dimension.name)
    as_of_df = history_df.filter(
        F.lit(day).between(F.col(VALID_FROM), F.col(VALID_UNTIL))
    )
    compared_df = detect_changes(
        as_of_df, dimension.stage(sources.on_days([day])), rule
    )
    affected_keys_df, key_count = scratch.keep_counted(
        compared_df.filter(F.col("change_kind") != "UNCHANGED").select(key_cols)
    )

    stored_df = scratch.keep(history_df.join(affected_keys_df, key_cols, "left_semi"))
    earlier_versions_df = stored_df.filter(F.col(VALID_FROM) < day).drop(VALID_UNTIL)
    replayed_df = distinct_semi_join(
        dimension.stage(sources.on_days(replay_days)), affected_keys_df
    )
    rebuilt_df = scratch.keep(
        replace(rule, has_copies=False).merge(
            None, replayed_df.unionByName(earlier_versions_df)
        )
    )

    all_days = loaded_days.union(replay_days)
    if key_count or all_days != loaded_days:
        changes_df = scratch.keep(
            compute_version_changes(stored_df, rebuilt_df, key_cols)
        )
        unchanged_folders = _find_unchanged_folders(
            latest_release, dimension.name, changes_df.select(*key_cols, VALID_FROM)
        )
        target_df = latest_release.read_folders(
            dimension.name,
            latest_release.folders(dimension.name).keys() - unchanged_folders,
        )
        # Expired versions can change too, so the repaired history is not based on an earlier release.
        with Draft(latest_release, base=store.release(0)) as draft:
            draft.write(
                dimension.name,
                apply_changes(target_df, changes_df, key_cols),
                rule.is_settled(),
            )
            draft.adopt(dimension.name, unchanged_folders)
            draft.publish(
                days=sorted(map(date.isoformat, all_days)),
                rules=latest_release.notes["rules"],
            )
    return diff_history(stored_df, rebuilt_df, key_cols)


def _find_unchanged_folders(
    release: Release, table_name: str, changes_df: DataFrame
) -> set[str]:
    settled_folders = release.tables[table_name].settled.keys()
    if not settled_folders:
        return set()
    folder_col = F.regexp_extract(
        "_metadata.file_path", "(data(?:/[^/]+){3})/[^/]+$", 1
    ).alias("folder")
    versions_df = release.read_folders(table_name, settled_folders).select(
        *changes_df.columns, folder_col
    )
    changed_folders_df = (
        versions_df.join(changes_df, changes_df.columns, "left_semi")
        .select("folder")
        .distinct()
    )
    return settled_folders - {folder for (folder,) in changed_folders_df.collect()}


def _get_all_loaded_days(release: Release) -> set[date]:
    days = set()
    while release.number:
        days.update(get_release_load_days(release))
        release = release.base()
    return days
