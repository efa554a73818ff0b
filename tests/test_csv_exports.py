"""Tests for parsing CSV exports, using synthetic valid and corrupt files."""

import csv
import io
from random import Random

import pytest

from crosstally.loads import jobs
from crosstally.schemas import EXPORT_COLUMNS
from crosstally.sources.csv_exports import EXPORT_FIELDS, find_unreadable_files
from crosstally.sources.csv_files import parse_files
from crosstally.storage.files import Location
from crosstally.storage.scratch import materialize
from crosstally.storage.warehouse import Layer
from tests.making import (
    HEADER_TO_COLUMN,
    corrupt_text,
    make_csv_text,
    make_export_row,
    collect_sorted_rows,
    make_upload,
    write_tables,
)

VALID_CSV = make_csv_text([make_export_row(1, 2.5)])
HEADER, RECORD = VALID_CSV.splitlines()

VALID_CASES = {
    "byte order mark": "\N{BYTE ORDER MARK}" + VALID_CSV,
    "byte order mark before a quote": "\N{BYTE ORDER MARK}"
    + make_csv_text([make_export_row(1, 2.5)], quoting=csv.QUOTE_ALL),
    "crlf": VALID_CSV.replace("\n", "\r\n"),
    "no final line break": VALID_CSV.rstrip(),
    "blank lines": f"\n{HEADER}\n\r\n\n{RECORD}\n\n",
    "leading zeros": make_csv_text([make_export_row("0001", "2.50")]),
    "exponent": make_csv_text([make_export_row(1, "25e-1")]),
    "moved and extra columns": make_csv_text(
        [make_export_row(1, 2.5)], ["Extra", *reversed(HEADER_TO_COLUMN), "More"]
    ),
    "extra last column": make_csv_text(
        [make_export_row(1, 2.5)], [*HEADER_TO_COLUMN, "Extra"]
    ),
    "very long note": make_csv_text(
        [make_export_row(1, 2.5, note='"long", ' * 50_000)]
    ),
}
INVALID_CASES = {
    "empty text": ("", 0, "no column Domain Code"),
    "missing column": (
        make_csv_text([make_export_row(1, 2.5)], [*HEADER_TO_COLUMN][:-1]),
        0,
        "no column Note",
    ),
    "heading in another case": (
        VALID_CSV.replace("Value", "value"),
        0,
        "no column Value",
    ),
    "too few fields": (VALID_CSV + "GT,1\n", 2, "the fields do not fit"),
    "too many fields": (VALID_CSV + RECORD + ",\n", 2, "the fields do not fit"),
    "far too many fields": (VALID_CSV + "," * 30_000, 2, "the fields do not fit"),
    "too few fields under an extra column": (
        f"{HEADER},Extra\n{RECORD}\n",
        1,
        "the fields do not fit",
    ),
    "cut off inside quotes": (VALID_CSV + RECORD + '"a no', 2, "the fields do not fit"),
    "word for a value": (
        make_csv_text([make_export_row(1, 1.0), make_export_row(1, "many")]),
        2,
        "Value is not a number",
    ),
    "value with a suffix": (
        make_csv_text([make_export_row(1, "5d")]),
        1,
        "Value is not a number",
    ),
    "fraction for a year": (
        make_csv_text([make_export_row(1, 1.0, year=2020.5)]),
        1,
        "Year is not a number",
    ),
    "code out of range": (
        make_csv_text([make_export_row(10**30, 1.0)]),
        1,
        "Item Code is not a number",
    ),
}
CASE_IDS = {
    case: case_id for case_id, case in enumerate([*VALID_CASES, *INVALID_CASES])
}
CSV_BY_CASE = VALID_CASES | {case: text for case, (text, _, _) in INVALID_CASES.items()}


@pytest.fixture(scope="module", params=["from a table", "from files"])
def read(request, spark, tmp_path_factory):
    """Return a function that parses CSV texts into valid files' rows and invalid files' errors, keyed by input index."""

    def read_from_table(texts):
        input_dir = write_tables(
            tmp_path_factory.mktemp("csv"),
            fao_uploads=[make_upload(*id_and_text) for id_and_text in enumerate(texts)],
        )
        return jobs.fao_csv_read(spark, input_dir), jobs.fao_unreadable_files(
            spark, input_dir
        )

    def read_from_files(texts):
        bucket = tmp_path_factory.mktemp("bucket")
        for file_id, text in enumerate(texts):
            (bucket / str(file_id)).write_bytes(text.encode())
        lines_df = parse_files(
            spark, str(bucket), list(Location(spark, str(bucket)).files())
        )
        lines_df = materialize(
            lines_df.withColumn("file_id", lines_df.file_name.cast("long"))
        )
        valid_df = lines_df.filter("line_no > 0").join(
            find_unreadable_files(lines_df), "file_id", "left_anti"
        )
        results = valid_df.select(
            "file_id", "line_no", *EXPORT_FIELDS
        ), find_unreadable_files(lines_df)
        return [df.withColumnRenamed("file_id", "upload_id") for df in results]

    return read_from_table if request.param == "from a table" else read_from_files


@pytest.fixture(scope="module")
def cases(read):
    return read(CSV_BY_CASE.values())


@pytest.fixture(scope="module")
def lines_read(cases):
    return collect_sorted_rows(
        cases[0], "upload_id", "line_no", "domain_code", "item_code", "value"
    )


@pytest.fixture(scope="module")
def defects(cases):
    return {row.upload_id: row for row in cases[1].collect()}


@pytest.mark.parametrize("case", VALID_CASES)
def test_parses_valid_csv_variants(lines_read, defects, case):
    assert [row[1:] for row in lines_read if row[0] == CASE_IDS[case]] == [
        (1, "GT", 1, 2.5)
    ]
    assert CASE_IDS[case] not in defects


@pytest.mark.parametrize("case", INVALID_CASES)
def test_single_parse_error_rejects_entire_file(lines_read, defects, case):
    _, line_no, expected_error = INVALID_CASES[case]
    assert [row for row in lines_read if row[0] == CASE_IDS[case]] == []
    assert defects[CASE_IDS[case]].line_no == line_no
    assert defects[CASE_IDS[case]].defect.startswith(expected_error)


def test_arbitrary_text_round_trips(read):
    rng = Random(5)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\\",
        '\\"',
        " ",
        "\t",
        "#",
        "a",
        "é",
        "😀",
        "NaN",
        "'",
        chr(0),
        chr(0xFFFF),
    ]
    columns = ["domain_code", "area_name", "note"]
    uploads, expected = [], []
    for upload_id in range(60):
        row_values = [
            ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in columns]
            for _ in range(30)
        ]
        headers = (
            rng.sample([*HEADER_TO_COLUMN], len(HEADER_TO_COLUMN))
            if upload_id % 3 == 0
            else [*HEADER_TO_COLUMN]
        )
        dialect = {
            "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            "lineterminator": "\r\n"[upload_id % 2 :],
        }
        rows = [
            make_export_row(1, 1.0, **dict(zip(columns, values, strict=True)))
            for values in row_values
        ]
        uploads.append(make_csv_text(rows, headers, **dialect))
        expected += [
            (upload_id, line_no, *(text or None for text in values))
            for line_no, values in enumerate(row_values, 1)
        ]
    assert (
        collect_sorted_rows(read(uploads)[0], "upload_id", "line_no", *columns)
        == expected
    )


def test_preserves_quoted_newlines_across_file_splits(read, configure):
    configure({"spark.sql.files.maxPartitionBytes": "50k"})
    notes = ["\n", 'a\n\n"b",\n', "plain", '"'] * 2600
    notes[5] = "longer than a split\n" * 8000
    # A quote inside an unquoted field is literal and does not start a quoted value.
    text = make_csv_text(
        [make_export_row(1, 1.0, note=note) for note in notes]
    ).replace("plain", 'pl"ain')
    expected = [
        (line_no, note.replace("plain", 'pl"ain'))
        for line_no, note in enumerate(notes, 1)
    ]
    assert collect_sorted_rows(read([text])[0], "line_no", "note") == expected


def parse_rows_with_python(csv_body: str) -> list[tuple]:
    converters = [
        {"string": str, "bigint": int, "double": float}[data_type.simpleString()]
        for _, _, data_type in EXPORT_COLUMNS
    ]
    try:
        rows = filter(None, csv.reader(io.StringIO(csv_body, newline=""), strict=True))
        return [
            tuple(
                convert(text) if text else None
                for convert, text in zip(converters, row, strict=True)
            )
            for row in rows
        ]
    except (csv.Error, ValueError):
        return []


def test_parsing_randomly_corrupted_files_matches_python_csv(spark, data_dir):
    rng = Random(1)
    valid_body = make_csv_text(
        [
            make_export_row(1, 2.5, note='a,"b"\nc'),
            make_export_row(2, None, area_name="x, y"),
        ]
    ).removeprefix(f"{HEADER}\n")
    texts = [
        corrupt_text(valid_body, rng, [*'",\n\\x0-.', "\r\n"]) for _ in range(2000)
    ]
    write_tables(
        data_dir,
        fao_uploads=[
            make_upload(upload_id, f"{HEADER}\n{text}")
            for upload_id, text in enumerate(texts)
        ],
    )
    expected = [
        (upload_id, line_no, *fields)
        for upload_id, text in enumerate(texts)
        for line_no, fields in enumerate(parse_rows_with_python(text), 1)
    ]
    assert collect_sorted_rows(jobs.fao_csv_read(spark, data_dir)) == expected


@pytest.mark.parametrize("records", [9_999, 25_000])
def test_large_file_preserves_line_numbers_across_chunks(spark, data_dir, records):
    upload = make_upload(
        1, [make_export_row(item_code, 1.0) for item_code in range(1, records + 1)]
    )
    result_df = jobs.fao_csv_read(
        spark, write_tables(data_dir, fao_uploads=[upload, upload])
    )
    assert collect_sorted_rows(result_df, "line_no", "item_code") == [
        (line_no, line_no) for line_no in range(1, records + 1)
    ]


def test_deduplicates_upload_events_and_quarantines_unreadable_files(
    spark, data_dir, warehouse
):
    upload = make_upload(1, [make_export_row(1, "NaN"), make_export_row(1, None)])
    result_df = jobs.fao_csv_read(
        spark,
        write_tables(data_dir, fao_uploads=[upload, upload, make_upload(2, "")]),
        warehouse,
    )
    assert collect_sorted_rows(result_df, "upload_id", "line_no", "value") == [
        (1, 1, None),
        (1, 2, None),
    ]
    assert collect_sorted_rows(
        warehouse.table(Layer.LOADING, "fao_unreadable_files").read(), "file_name"
    ) == [("export_2.csv",)]
