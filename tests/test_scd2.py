"""Tests for the SCD Type 2 merge rules, using hand-computed cases and a day-by-day reference simulation."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse.functions.dates import OPEN_END_DATE as OPEN
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.scd2 import (
    EndDatedScd2,
    LoadDays,
    Scd2,
    StableScd2,
    detect_changes,
)
from tallyhouse.operators.scd2_variants import (
    DeletionAwareScd2,
    IncrementalScd2,
    ReplayTolerantScd2,
    SurrogateKeyScd2,
    UncheckedKeyScd2,
)
from tests.support import sort_rows, rows

HISTORY_SCHEMA = "key int, value string, valid_from date, valid_until date"
JAN_1 = date(2025, 1, 1)
JAN_20 = date(2025, 1, 20)
JAN_31 = date(2025, 1, 31)
FEB_1 = date(2025, 2, 1)
ONE_DAY = timedelta(days=1)
DAYS = [JAN_1 + offset * ONE_DAY for offset in (0, 1, 2, 5, 6, 9)]
BATCHINGS = {
    "at_once": [DAYS],
    "in_three": [DAYS[:2], DAYS[2:3], DAYS[3:]],
    "daily": [[day] for day in DAYS],
}


def load_in_batches(spark, rule, staged, batches):
    """Merge batches sequentially as the loader does, excluding finalized (settled) rows from later merges."""
    live_df = None
    settled_rows = []
    previous_day = None
    for days in batches:
        merged_df = rule.merge(
            live_df,
            staged.filter(F.col("valid_from").isin(days)),
            LoadDays(days, previous_day),
        )
        flagged_rows = merged_df.withColumn("settled", rule.is_settled()).collect()
        settled_rows += [row[:-1] for row in flagged_rows if row.settled]
        live_df = create_local_df(
            spark,
            [row[:-1] for row in flagged_rows if not row.settled],
            merged_df.schema,
        )
        previous_day = days[-1]
    return live_df.unionByName(create_local_df(spark, settled_rows, live_df.schema))


def merge_two_batches(spark, rule_cls, first_state, second_state):
    staged = [
        (1, *state[:1], day, state[1])
        for day, state in ((JAN_1, first_state), (FEB_1, second_state))
        if state
    ]
    history = load_in_batches(
        spark,
        rule_cls(("key",)),
        create_local_df(spark, staged, HISTORY_SCHEMA),
        [[JAN_1], [FEB_1]],
    )
    return rows(history, "valid_from", "value", "valid_until")


@pytest.mark.parametrize("rule", [EndDatedScd2, StableScd2])
@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ((None, OPEN), (None, OPEN), [(JAN_1, None, OPEN)]),
        ((None, OPEN), ("b", OPEN), [(JAN_1, None, JAN_31), (FEB_1, "b", OPEN)]),
        (("a", OPEN), ("A", JAN_20), [(JAN_1, "a", JAN_31), (FEB_1, "A", JAN_20)]),
        (("a", OPEN), None, [(JAN_1, "a", OPEN)]),
        (("a", JAN_20), ("a", OPEN), [(JAN_1, "a", JAN_20), (FEB_1, "a", OPEN)]),
    ],
)
def test_end_dated_and_stable_rules_agree_on_common_cases(
    spark, rule, first, second, expected
):
    assert merge_two_batches(spark, rule, first, second) == expected


def test_end_date_change_alone_expires_version_only_under_stable_rule(spark):
    assert merge_two_batches(spark, EndDatedScd2, ("a", OPEN), ("a", JAN_20)) == [
        (JAN_1, "a", OPEN)
    ]
    assert merge_two_batches(spark, StableScd2, ("a", OPEN), ("a", JAN_20)) == [
        (JAN_1, "a", JAN_20)
    ]


def test_only_stable_rule_stores_expired_entity_once(spark):
    expired_state = ("a", JAN_20)
    assert merge_two_batches(spark, EndDatedScd2, expired_state, expired_state) == [
        (JAN_1, *expired_state),
        (FEB_1, *expired_state),
    ]
    assert merge_two_batches(spark, StableScd2, expired_state, expired_state) == [
        (JAN_1, *expired_state)
    ]


@pytest.mark.parametrize(
    ("staged", "message"),
    [
        ([(None, "a", OPEN)], "Null business key"),
        (
            [(7, "a", OPEN), (7, None, OPEN), (7, "a", OPEN)],
            'Conflicting rows.*"key":7',
        ),
        ([(7, "a", OPEN), (7, "a", JAN_20)], "Conflicting rows"),
    ],
)
@pytest.mark.parametrize("rule", [Scd2, EndDatedScd2, StableScd2])
def test_merge_fails_on_null_or_conflicting_keys(spark, rule, staged, message):
    staged = create_local_df(
        spark, [(key, value, JAN_1, end) for key, value, end in staged], HISTORY_SCHEMA
    )
    with pytest.raises(SparkRuntimeException, match=message):
        rule(("key",)).merge(None, staged).collect()


@pytest.mark.parametrize("rule", [Scd2, EndDatedScd2, StableScd2])
def test_merge_fails_on_row_older_than_stored_version(spark, rule):
    live_df, staged = (
        create_local_df(spark, [(1, "a", day, OPEN)], HISTORY_SCHEMA)
        for day in (FEB_1, JAN_1)
    )
    with pytest.raises(SparkRuntimeException, match="predates the stored version"):
        rule(("key",)).merge(live_df, staged).collect()


def test_detect_changes_reports_changed_columns(spark):
    schema = "key int, a string, b int, note string"
    current_df = create_local_df(
        spark, [(1, None, None, "x"), (2, "a", 1, "x"), (3, "a", 1, "x")], schema
    )
    staged = create_local_df(
        spark,
        [(1, None, None, "y"), (2, "a ", None, "x"), (4, None, None, "x")] * 2,
        schema,
    )
    changes_df = detect_changes(current_df, staged, Scd2(("key",), untracked=("note",)))
    assert rows(changes_df) == [
        (1, "UNCHANGED", None),
        (2, "CHANGED", "a,b"),
        (4, "NEW", None),
    ]


@dataclass
class Record:
    key: int | None
    value: str | None
    note: int | None
    valid_from: date
    valid_until: date = OPEN
    edited: date | None = None
    end_reason: str | None = None


def generate_random_extracts(with_ends=False, shared_keys=False):
    rng = Random(5)
    nearby_dates = [JAN_1 + offset * ONE_DAY for offset in range(-1, 11)]
    return [
        Record(
            key=rng.choice([None, *range(120)]) if shared_keys else i,
            value=rng.choice(["a", "a", "a", "b", None]),
            note=i if shared_keys else rng.choice([None, 1, 2]),
            valid_from=day,
            valid_until=rng.choice([OPEN] * 8 + nearby_dates) if with_ends else OPEN,
            edited=rng.choice([None, *nearby_dates]),
        )
        for day in DAYS
        for i in range(300)
        if rng.random() < 0.8
    ]


def expire_then_insert(history, staged, day):
    for version in history:
        change_flags = (
            row.key == version.key and row.value != version.value for row in staged
        )
        if (
            version.valid_until == OPEN
            and version.key is not None
            and any(change_flags)
        ):
            version.valid_until, version.end_reason = day - ONE_DAY, "CHANGED"
    open_keys = {version.key for version in history if version.valid_until == OPEN} - {
        None
    }
    history += [replace(row) for row in staged if row.key not in open_keys]


def compare_with_latest(history, staged, day):
    latest_versions = {version.key: version for version in history}
    for row in staged:
        latest = latest_versions.get(row.key)
        is_unchanged = latest is not None and latest.value == row.value
        is_active = latest is not None and latest.valid_until >= day
        if is_active:
            latest.valid_until = row.valid_until if is_unchanged else day - ONE_DAY
        if not is_unchanged or (not is_active and row.valid_until > day):
            history.append(replace(row))


def also_close_absent(history, staged, day):
    staged_keys = {row.key for row in staged}
    for version in history:
        if version.valid_until == OPEN and version.key not in staged_keys:
            version.valid_until, version.end_reason = day - ONE_DAY, "DELETED"
    expire_then_insert(history, staged, day)


def only_edited_or_new(history, staged, day):
    known_keys = {version.key for version in history}
    watermark = DAYS[DAYS.index(day) - 1]
    captured_rows = [
        row
        for row in staged
        if row.key not in known_keys or row.edited is None or row.edited >= watermark
    ]
    expire_then_insert(history, captured_rows, day)


def simulate_daily_loads(records, load_one_day):
    history = []
    for day in DAYS:
        load_one_day(history, [row for row in records if row.valid_from == day], day)
    return history


def make_staged_df(spark, records, *extra_date_cols):
    columns = ["key", "value", "note", "valid_from", *extra_date_cols]
    schema = ", ".join(
        [
            "key int",
            "value string",
            "note int",
            *(f"{name} date" for name in columns[3:]),
        ]
    )
    with_duplicates = records + records[::7]
    return create_local_df(
        spark,
        [tuple(getattr(row, name) for name in columns) for row in with_duplicates],
        schema,
    )


SCD2_COLUMN_CONFIG = {"key": ("key",), "untracked": ("note",)}
RULES = {
    "plain": (
        Scd2(**SCD2_COLUMN_CONFIG),
        expire_then_insert,
        generate_random_extracts(),
        [],
    ),
    "replay_tolerant": (
        ReplayTolerantScd2(**SCD2_COLUMN_CONFIG),
        expire_then_insert,
        generate_random_extracts(),
        [],
    ),
    "end_dated": (
        EndDatedScd2(**SCD2_COLUMN_CONFIG),
        expire_then_insert,
        generate_random_extracts(with_ends=True),
        ["valid_until"],
    ),
    "stable": (
        StableScd2(**SCD2_COLUMN_CONFIG),
        compare_with_latest,
        generate_random_extracts(with_ends=True),
        ["valid_until"],
    ),
    "deletion_aware": (
        DeletionAwareScd2(**SCD2_COLUMN_CONFIG),
        also_close_absent,
        generate_random_extracts(),
        [],
    ),
    "incremental": (
        IncrementalScd2(**SCD2_COLUMN_CONFIG, edited_on="edited"),
        only_edited_or_new,
        generate_random_extracts(),
        ["edited"],
    ),
    "unchecked_key": (
        UncheckedKeyScd2(**SCD2_COLUMN_CONFIG),
        expire_then_insert,
        generate_random_extracts(shared_keys=True),
        [],
    ),
}


@pytest.mark.parametrize("batching", BATCHINGS)
@pytest.mark.parametrize("rule_name", RULES)
def test_batched_loads_match_daily_simulation(spark, rule_name, batching):
    rule, load_one_day, records, extra_date_cols = RULES[rule_name]
    history = load_in_batches(
        spark,
        rule,
        make_staged_df(spark, records, *extra_date_cols),
        BATCHINGS[batching],
    )
    expected = simulate_daily_loads(records, load_one_day)
    assert rows(history) == sort_rows(
        [getattr(version, name) for name in history.columns] for version in expected
    )


@pytest.mark.parametrize("rule_name", RULES)
def test_heavily_duplicated_row_does_not_change_history(cluster_like_spark, rule_name):
    rule, load_one_day, records, extra_date_cols = RULES[rule_name]
    staged = make_staged_df(
        cluster_like_spark,
        records + records[-1:] * (len(records) // 2),
        *extra_date_cols,
    )
    history = load_in_batches(cluster_like_spark, rule, staged, [DAYS[:4], DAYS[4:]])
    expected = simulate_daily_loads(records, load_one_day)
    assert rows(history) == sort_rows(
        [getattr(version, name) for name in history.columns] for version in expected
    )


def test_replayed_or_overlapping_batches_are_idempotent(spark):
    staged = make_staged_df(spark, generate_random_extracts())
    rule = ReplayTolerantScd2(**SCD2_COLUMN_CONFIG)
    replayed_df = load_in_batches(
        spark, rule, staged, [DAYS[:3], DAYS[:3], DAYS[2:], DAYS[2:]]
    )
    assert rows(replayed_df) == rows(Scd2(**SCD2_COLUMN_CONFIG).merge(None, staged))


@pytest.mark.parametrize("batching", ["at_once", "in_three"])
def test_surrogate_keys_are_gapless_and_link_to_previous_version(
    cluster_like_spark, batching
):
    records = generate_random_extracts()
    expected = []
    latest_by_key = {}
    for surrogate_key, version in enumerate(
        simulate_daily_loads(records, expire_then_insert), 1
    ):
        previous_key, previous_version_num = latest_by_key.get(version.key, (None, 0))
        latest_by_key[version.key] = (surrogate_key, previous_version_num + 1)
        validity = (version.valid_from, version.valid_until)
        expected.append(
            (
                version.key,
                *validity,
                surrogate_key,
                previous_version_num + 1,
                previous_key,
                version.valid_until == OPEN,
            )
        )

    rule = SurrogateKeyScd2(**SCD2_COLUMN_CONFIG, surrogate="id", key_order=("key",))
    history = load_in_batches(
        cluster_like_spark,
        rule,
        make_staged_df(cluster_like_spark, records),
        BATCHINGS[batching],
    )
    assert rows(history.drop("value", "note")) == sort_rows(expected)
