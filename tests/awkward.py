"""Synthetic data with frequent edge cases: nulls, NaN, zeros, ties, duplicates and inconsistent dimension tables."""

import csv
import json
from random import Random

from crosstally import codes
from tests.making import (
    HEADER_TO_COLUMN,
    make_archive_rows,
    make_csv_text,
    day,
    make_export_row,
    make_page,
    make_series,
    make_upload,
)

COUNTRIES = [(1, "AAA"), (2, "BBB"), (3, "BBB"), (4, None), (5, "aaa"), (6, "ZZZ")]
CW_ITEMS = [
    (codes.CW_GRAND_TOTAL, None, None),
    ("Energy", "E", 1),
    ("Power", "E", 2),
    ("Transport", "E", 2),
    ("Farming", "A", 1),
    ("Land", "L", 1),
    ("Land, old", "L", 1),
    ("Loose total", None, 1),
    ("Loose part", None, 2),
    ("Orphan", "W", 2),
    ("Detail", "E", 3),
]
FAO_ITEMS = [
    (1, "Farming", "A", 1, None, None),
    (2, "Cattle", "A", 2, "FG", 2),
    (3, None, "A", 2, "FG", 2),
    (4, "Land", "L", 1, "LU", 2),
    (5, "Forest", "L", 2, "FO", 2),
    (6, "Farm gate", None, None, "FG", 1),
    (7, "Land use", None, 1, "LU", 1),
    (8, "Loose part", None, 2, None, 2),
    (9, "Unlisted stage", "X", 2, "PX", 1),
    (6821, "Energy", "E", 1, None, None),
    (6994, "Farm fuel", "E", 2, "FG", 2),
    (6819, "Other, also a category total", "O", 1, None, None),
    (6518, "Agrifood", None, None, None, None),
]
FAO_CATEGORIES = [
    ("FG", "Farm gate", "A"),
    ("LU", None, "A"),
    ("FO", "Forest", "N"),
    ("UN", "Unsorted", None),
]
IPCC_CATEGORIES = [("A", "Farming"), ("E", None), ("O", "Other")]

_AREAS = [1, 1, 2, 3, 4, 5, 99]
_YEARS = [2009, 2010, 2012, 2013, 2014, 2016, 2019, 2020]
_STORED_ITEMS = [
    *(item[0] for item in FAO_ITEMS),
    6825,
    6508,
    6817,
    6818,
    6991,
    4000001,
    4000002,
    5000001,
    5000003,
]
_SENT_ITEMS = [
    1,
    2,
    4,
    5,
    6821,
    6817,
    6818,
    6991,
    6994,
    6504,
    6508,
    4000001,
    4000002,
    5000001,
    None,
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    return {
        "countries": COUNTRIES,
        "cw_items": CW_ITEMS,
        "fao_items": FAO_ITEMS,
        "fao_categories": FAO_CATEGORIES,
        "ipcc_categories": IPCC_CATEGORIES,
        "cw_data": _random_cw_data(rng),
        "fao_data": _random_fao_data(rng),
        "cw_requests": [_random_request(rng, request_id) for request_id in range(30)],
        "cw_pages": [_random_page(rng, page_id) for page_id in range(50)],
        "fao_rows": [
            row for file_id in range(60) for row in _random_archived_file(rng, file_id)
        ],
        "fao_uploads": [
            upload
            for upload_id in range(50)
            for upload in [_random_upload(rng, upload_id)] * rng.choice([1, 1, 2])
        ],
    }


def _random_value(
    rng: Random, scale: float = 1, missing: float | None = None
) -> float | None:
    typical_value = round(rng.uniform(-3, 9), 3) * scale
    return rng.choices(
        [typical_value, scale, 0.0, float("nan"), missing], [9, 4, 2, 1, 1]
    )[0]


def _random_timestamp(rng: Random):
    """Return a timestamp near a year boundary, drawn from a small set so that ties are frequent."""
    return day(rng.choice([-0.4, -0.01, 0, 0.3, 0.6, 2]))


def _random_cw_data(rng: Random) -> list[tuple]:
    sectors = [*(item[0] for item in CW_ITEMS), "energy "]
    rows = [
        (
            100 * country_index + sector_index,
            country,
            sector,
            rng.choice(["Mt", None]),
            year,
            _random_value(rng, missing=-0.0),
        )
        for country_index, country in enumerate(["AAA", "BBB", "aaa", "WORLD"])
        for sector_index, sector in enumerate(sectors)
        for year in rng.sample(_YEARS, 5)
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]
    return rows + [
        (1, "AAA", "Energy", "Mt", 2019, _random_value(rng, missing=2.0))
        for _ in range(150)
    ]


def _random_fao_data(rng: Random) -> list[tuple]:
    rows = [
        (
            area,
            item,
            year,
            rng.choice(["kt", "kt", "", None]),
            _random_value(rng, 1000),
            "E",
            None,
            day(400),
        )
        for area in _AREAS
        for year in rng.sample(_YEARS, 6)
        for item in rng.choices(_STORED_ITEMS, k=20)
    ]
    return rows + [(1, 6821, 2019, "kt", _random_value(rng, 1000)) for _ in range(20)]


def _random_request(rng: Random, request_id: int) -> tuple:
    regions = rng.choice([None, None, [], ["AAA", "AAA"], ["aaa", None], [None]])
    return (
        request_id,
        _random_timestamp(rng),
        rng.choice([None, 2009, 2009, 2020]),
        rng.choice([None, 2019, 2023]),
        regions,
    )


def _random_page(rng: Random, page_id: int) -> tuple:
    def make_record() -> dict:
        years = rng.sample([*_YEARS, 2022, 2023, None], rng.randint(0, 5))
        overrides = rng.choice(
            [
                {},
                {},
                {},
                {"gas": "CO2"},
                {"unit": None},
                {"sector": "Land"},
                {"sector": None},
                {"iso_code3": "aaa"},
            ]
        )
        values = {year: rng.choice([None, 0, 1.5, 2.25, -7]) for year in years}
        return make_series(
            rng.choice([1, 2, 4, 101, 900, 901, None]), values, **overrides
        )

    body = json.dumps(
        {"data": [make_record() for _ in range(rng.randint(0, 3))]},
        indent=rng.choice([None, 1]),
    )
    return make_page(
        page_id,
        rng.randrange(32),
        rng.choices([body, body[:-3], None, '{"error": 1}'], [20, 1, 1, 1])[0],
    )


def _random_lines(rng: Random) -> list[dict]:
    def make_line(item: int | None, element: int | None, **key_fields) -> dict:
        edge_cases = [
            {"unit": None},
            {"unit": "KT"},
            {"domain_code": "gt"},
            {"source_code": None},
            {"year": None},
        ]
        text_fields = {
            "flag": rng.choice(["E", "X", None]),
            "note": rng.choice([None, 'a "b",\nc\\']),
        }
        return make_export_row(
            item,
            _random_value(rng, 1000),
            element,
            **key_fields | text_fields | rng.choice([{}] * 25 + edge_cases)
        )

    lines = []
    for _ in range(rng.randint(0, 2)):
        key_fields = {
            "area_code": rng.choice(_AREAS),
            "year": rng.choice([2019, 2020, 2021, 2084]),
        }
        lines += [
            make_line(item, codes.ALL_GASES, **key_fields)
            for item in rng.sample(_SENT_ITEMS, 6)
        ]
        gases = rng.choices(
            [*codes.COMBUSTION_GASES, codes.F_GASES, None], k=rng.randint(0, 2)
        )
        lines += [make_line(codes.FOOD_RETAIL, gas, **key_fields) for gas in gases]
    return lines


def _random_archived_file(rng: Random, file_id: int) -> list[dict]:
    out_of_scope_rows = (
        [make_export_row(1, 1.0, domain_code="XX", uploaded_at=day(3))]
        if file_id % 7 == 0
        else []
    )
    return make_archive_rows(
        file_id, _random_lines(rng) + out_of_scope_rows, _random_timestamp(rng)
    )


def _random_upload(rng: Random, upload_id: int) -> tuple:
    headers = rng.choices(
        [
            [*HEADER_TO_COLUMN],
            ["Extra", *reversed(HEADER_TO_COLUMN)],
            [*HEADER_TO_COLUMN][1:],
        ],
        [8, 3, 1],
    )[0]
    dialect = {
        "lineterminator": rng.choice(["\n", "\r\n"]),
        "quoting": rng.choice([csv.QUOTE_ALL, 0]),
    }
    text = (
        make_csv_text(_random_lines(rng), headers, **dialect)
        + rng.choices(["", "\n", "GT,short\n"], [8, 2, 1])[0]
    )
    return make_upload(upload_id, text, _random_timestamp(rng))
