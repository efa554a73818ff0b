"""Allow and block lists for URLs, matched through hashed host-suffix and path-prefix expressions.

A URL expands to every ``host suffix + path prefix`` that a rule could be equal to. Expressions meet rules in an
equi-join on the first bytes of their SHA-256 digests, so a list of any length costs one join on a short key. The full
digests then confirm the match, and precedence picks one rule. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.llm.corpus import broadcast_if_small
from crosstally.llm.expressions import ascii_lower

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains, where the URL's path starts with the
    rule's. The longest rule wins; in a tie a block wins, and then the later in alphabetical order. A URL that no rule
    fits has a null ``rule`` and the ``default`` verdict.

    The host is what follows the first ``://``, with A to Z lower-cased. A null URL, or one without ``://``, has an
    empty host and path. Repeated rows and rows without an id are judged like any other, other columns are ignored, and
    no pages give no rows. However long a URL is, it expands to one expression per shape of rule. A rule without a
    host or verdict is ignored, and one without a path fits every path.
    """
    listed = _prepare_rules(rules, prefix_bytes)
    # Bounded by the labels of the deepest rule times the characters of the longest.
    shapes = listed.select("labels", "path_length").distinct().collect()

    url = F.coalesce("url", F.lit(""))
    located = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    expressions = F.zip_with(
        F.lit([shape.labels for shape in shapes]).cast("array<int>"),
        F.lit([shape.path_length for shape in shapes]).cast("array<int>"),
        lambda labels, length: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -labels),
            F.left("path", length),
        ),
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    winners = (
        located.withColumn("expression", F.explode(F.array_distinct(expressions)))
        .withColumn("url_digest", F.sha2("expression", 256))
        .withColumn("prefix", _hash_prefix(F.col("url_digest"), prefix_bytes))
        .join(
            broadcast_if_small(listed.select("prefix", "digest", "rule", "verdict")),
            "prefix",
        )
        # Digests are equally long. Written as an equality, they would become part of the join's key.
        .filter(F.col("url_digest").startswith(F.col("digest")))
        .groupBy(F.struct(*located.columns).alias("page"))
        .agg(F.max(precedence).alias("winner"))
    )
    return (
        located.select(F.struct(*located.columns).alias("page"))
        .join(winners, "page", "left")
        .select(
            "page.*",
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    digest = F.sha2(F.concat(host, path), 256)
    return rules.filter("host <> '' AND verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        digest.alias("digest"),
        _hash_prefix(digest, prefix_bytes).alias("prefix"),
    )


def _hash_prefix(hex_digest: Column, n_bytes: int) -> Column:
    return F.conv(F.substring(hex_digest, 1, 2 * n_bytes), 16, 10).cast("long")
