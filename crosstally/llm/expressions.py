"""Column expressions over texts, made of built-in functions only."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# All of ASCII but its letters and digits.
_TERM_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """What stands between ASCII white space, unchanged."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def extract_terms(text: Column) -> Column:
    """The words as they are searched for: without ASCII punctuation, and with A to Z in lower case.

    One translation and a split at spaces take a third of the time of a regular expression.
    """
    spaced = F.translate(
        text,
        ascii_uppercase + _TERM_SEPARATORS,
        ascii_lowercase + " " * len(_TERM_SEPARATORS),
    )
    return F.array_remove(F.split(spaced, " "), "")


def drop_first(values: Column, places: int) -> Column:
    """An array without its first ``places`` elements."""
    return F.slice(values, places + 1, F.size(values))


def indices(count: Column) -> Column:
    """0 to ``count - 1``; empty if ``count`` is not positive, where ``sequence`` would count backwards."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def covered_length(spans: Column) -> Column:
    """How many positions an array of ``(start, stop)`` structs covers. They may overlap and come in any order."""

    def add(so_far: Column, span: Column) -> Column:
        reach = F.greatest(so_far.reach, span.stop)
        gained = reach - F.greatest(so_far.reach, span.start)
        return F.struct((so_far.total + gained).alias("total"), reach.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans), F.struct(zero.alias("total"), zero.alias("reach")), add
    ).total
