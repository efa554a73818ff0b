"""Table and column descriptions for the two main models, stored as metadata with the published tables."""

from typing import NamedTuple


class TableDescription(NamedTuple):
    """Descriptions of a table and its columns."""

    table: str
    columns: dict[str, str]


DESCRIPTIONS = {
    "datasets_comparison": TableDescription(
        "One row per country and year: both sources' emissions over the categories they share, and their difference.",
        {
            "country_code": "Letter code of the country, as in the country dimension.",
            "cw_value": "The cw source's total in megatons.",
            "fao_value": "The fao source's total, converted to megatons.",
            "values_difference": "cw_value minus fao_value, in megatons.",
            "relative_difference": "values_difference divided by fao_value, to four places; null if fao_value is 0.",
            "running_total_difference": "The country's differences added up to and including this year.",
            "ma5_values_difference": "Mean difference of this row and up to two of the country's rows on either side.",
            "cw_yoy_difference": "Change of cw_value since the country's previous compared year; null in its first.",
            "fao_yoy_difference": "Change of fao_value since the country's previous compared year; null in its first.",
        },
    ),
    "datasets_comparison_overview": TableDescription(
        "One row per country: how far the sources are apart over all compared years, and how that ranks.",
        {
            "country_code": "Letter code of the country, as in the country dimension.",
            "total_difference": "Sum of the yearly differences, cw minus fao, in megatons.",
            "avg_difference": "Mean of the yearly differences, in megatons.",
            "avg_relative_difference": "Mean of the yearly relative differences, without the years that have none.",
            "rank_by_relative_difference": "1 for the greatest avg_relative_difference; ties share a rank, nulls last.",
        },
    ),
}
