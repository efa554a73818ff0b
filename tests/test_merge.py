"""Tests for the keyed upsert against a row-by-row reference merge, and for pre-merge validation."""

from random import Random

import pytest

from crosstally import schemas
from crosstally.loads.cw import MERGE_RULE
from crosstally.operators.merge import merge_rows
from crosstally.operators.required import conform_to_schema
from crosstally.operators.year_masks import count_rows_and_flag_duplicates
from crosstally.storage.scratch import materialize
from tests.comparing import assert_same_rows
from tests.making import day, create_df, collect_sorted_rows

STAGED_SCHEMA = schemas.CW_DATA[:].add("request_id", "long")


def make_random_row(rng: Random, key: tuple[int, int], **overrides) -> dict:
    labels = {"iso_code3": rng.choice("ABC"), "sector": rng.choice("XYZ")}
    return (
        {
            "id": key[0],
            "year": key[1],
            "unit": rng.choice(["Mt", None]),
            "value": rng.random(),
        }
        | labels
        | overrides
    )


def compute_reference_merge(
    existing_rows: list[dict], staged_rows: list[dict]
) -> list[dict]:
    merged_rows = [dict(row) for row in existing_rows]
    for staged_row in sorted(
        staged_rows, key=lambda row: (row["upload_timestamp_utc"], row["request_id"])
    ):
        matches = [
            row
            for row in merged_rows
            if (row["id"], row["year"]) == (staged_row["id"], staged_row["year"])
        ]
        for row in matches:
            row.update(
                {
                    column: staged_row[column]
                    for column in ("unit", "value", "upload_timestamp_utc")
                }
            )
        if not matches:
            merged_rows.append(dict(staged_row))
    return merged_rows


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("seed", range(2))
def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, configure, seed, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = Random(seed)
    keys = [(series_id, year) for series_id in range(8) for year in (2019, 2020)]
    existing_rows = [
        make_random_row(rng, key, upload_timestamp_utc=day(50))
        for key in rng.choices(keys, k=10)
    ]
    responses = [
        [
            make_random_row(
                rng, key, request_id=request_id, upload_timestamp_utc=timestamp
            )
            for key in rng.sample(keys, 5)
        ]
        for request_id, timestamp in enumerate(day(rng.randrange(3)) for _ in range(9))
    ]
    rng.shuffle(responses)

    target_df = create_df(spark, schemas.CW_DATA, existing_rows)
    for batch in (responses[:4], responses[3:7], responses[7:] + responses[:1]):
        target_df = materialize(
            merge_rows(
                target_df, create_df(spark, STAGED_SCHEMA, sum(batch, [])), MERGE_RULE
            )
        )
    expected_df = create_df(
        spark,
        schemas.CW_DATA,
        compute_reference_merge(existing_rows, sum(responses, [])),
    )
    assert_same_rows(target_df.select(schemas.CW_DATA.names), expected_df)


def test_null_in_a_required_column_fails_the_write(spark):
    df = create_df(spark, schemas.FAO_DATA.toNullable(), [(1, None, 2020)])
    with pytest.raises(Exception, match="Required column item_code is null"):
        conform_to_schema(df, schemas.FAO_DATA).collect()


def test_distinguishes_duplicate_years_from_bitmask_collisions(spark):
    years_by_file = {1: [2020, 2084, -44, 20, 2**62], 2: [63, 63], 3: [-1, -1, 5]}
    df = create_df(
        spark,
        "file long, item long, year long",
        [
            (file_id, 7, year)
            for file_id in years_by_file
            for year in years_by_file[file_id]
        ],
    )
    assert collect_sorted_rows(
        count_rows_and_flag_duplicates(df, "file", ["item"])
    ) == [(1, 5, False), (2, 2, True), (3, 3, True)]
