"""Tests for parsing JSON pages, using synthetic valid and corrupt response bodies."""

import json
from random import Random

import pytest

from crosstally.loads import jobs
from crosstally.sources.json_pages import TEXT_FIELDS
from crosstally.storage.warehouse import Layer, Warehouse
from tests.making import (
    corrupt_text,
    make_page,
    collect_sorted_rows,
    make_series,
    write_tables,
)

VALID_JSON = json.dumps({"data": [make_series(1, {2020: 1.5})]})


def make_body_with_modified_record(**overrides) -> str:
    return json.dumps(
        {"data": [make_series(1, {2020: 1.5}), make_series(2, {}) | overrides]}
    )


VALID_CASES = {
    "plain": (VALID_JSON, [(1, "Energy", 1)]),
    "white space": (
        f"\n {json.dumps(json.loads(VALID_JSON), indent=2)}\r\n",
        [(1, "Energy", 1)],
    ),
    "no records": ('{"meta": {"data": 5}, "data": []}', []),
    "absent or null": (
        '{"data": [{}, {"id": null, "sector": null, "emissions": null}]}',
        [(None, None, 0)] * 2,
    ),
    "incomplete points": (
        '{"data": [{"emissions": [{}, {"value": 3, "x": []}]}]}',
        [(None, None, 2)],
    ),
    "escapes": (json.dumps({"data": [{"sector": ' é"\\\n'}]}), [(None, ' é"\\\n', 0)]),
    "text that looks like a number": (
        '{"data": [{"sector": "5", "gas": null, "unit": "true"}]}',
        [(None, "5", 0)],
    ),
}
INVALID_CASES = {
    "null body": None,
    "empty body": "",
    "html": "<html>Gateway timed out</html>",
    "cut off": VALID_JSON[:-2],
    "text after the object": VALID_JSON + " and more",
    "two objects": f"{VALID_JSON},{VALID_JSON}",
    "stray closing brackets": VALID_JSON + "]}",
    "array of pages": f"[{VALID_JSON}]",
    "single quotes": VALID_JSON.replace('"', "'"),
    "error object": '{"error": "too many requests"}',
    "null data": '{"data": null}',
    "object for data": '{"data": {}}',
    "null record": '{"data": [null]}',
    "number for a record": '{"data": [1]}',
    "text for an id": make_body_with_modified_record(id="2"),
    "fraction for an id": make_body_with_modified_record(id=2.5),
    "number for a text": make_body_with_modified_record(sector=5),
    "object for a text": make_body_with_modified_record(unit={"name": "Mt"}),
    "boolean for a text": make_body_with_modified_record(gas=False),
    "object for a series": make_body_with_modified_record(emissions={"year": 2020}),
    "null point": make_body_with_modified_record(emissions=[None]),
    "text for a value": make_body_with_modified_record(
        emissions=[{"year": 2020, "value": "NaN"}]
    ),
    "text for a year": make_body_with_modified_record(
        emissions=[{"year": "2020", "value": 1}]
    ),
}
CASE_IDS = {
    case: case_id for case_id, case in enumerate([*VALID_CASES, *INVALID_CASES])
}


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    bodies = {case: body for case, (body, _) in VALID_CASES.items()} | INVALID_CASES
    input_dir = write_tables(
        tmp_path_factory.mktemp("json"),
        cw_pages=[make_page(CASE_IDS[c], 1, b) for c, b in bodies.items()],
    )
    warehouse = Warehouse.one_off(spark)
    records = collect_sorted_rows(
        jobs.cw_page_records(spark, input_dir, warehouse),
        "page_id",
        "id",
        "sector",
        "points",
    )
    return records, dict(
        collect_sorted_rows(
            warehouse.table(Layer.LOADING, "cw_unreadable_pages").read(),
            "page_id",
            "body",
        )
    )


@pytest.mark.parametrize("case", VALID_CASES)
def test_parses_page_matching_schema(outcome, case):
    records, quarantined = outcome
    assert [row[1:] for row in records if row[0] == CASE_IDS[case]] == VALID_CASES[
        case
    ][1]
    assert CASE_IDS[case] not in quarantined


@pytest.mark.parametrize("case", INVALID_CASES)
def test_quarantines_entire_invalid_page(outcome, case):
    records, quarantined = outcome
    assert [row for row in records if row[0] == CASE_IDS[case]] == []
    assert quarantined[CASE_IDS[case]] == INVALID_CASES[case]


def count_records_with_python(body: str) -> int:
    def matches_schema(obj, **allowed_types):
        return type(obj) is dict and all(
            obj.get(k) is None or type(obj[k]) in allowed_types[k]
            for k in allowed_types
        )

    try:
        records = json.loads(body)["data"]
    except (ValueError, KeyError, TypeError):
        return 0
    is_valid = type(records) is list and all(
        matches_schema(
            record, id=[int], emissions=[list], **dict.fromkeys(TEXT_FIELDS, [str])
        )
        and all(
            matches_schema(point, year=[int], value=[int, float])
            for point in record.get("emissions") or []
        )
        for record in records
    )
    return len(records) if is_valid else 0


def test_validation_of_randomly_corrupted_pages_matches_python_reference(
    spark, data_dir
):
    rng = Random(1)
    bodies = [
        corrupt_text(VALID_JSON, rng, [*'{}[]",:\\ 0-.e', "null"]) for _ in range(3000)
    ]
    write_tables(
        data_dir,
        cw_pages=[make_page(page_id, 1, body) for page_id, body in enumerate(bodies)],
    )
    expected = [
        (page_id,)
        for page_id, body in enumerate(bodies)
        for _ in range(count_records_with_python(body))
    ]
    assert (
        collect_sorted_rows(jobs.cw_page_records(spark, data_dir), "page_id")
        == expected
    )
