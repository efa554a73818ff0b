"""Reference implementations of selected jobs in plain DuckDB SQL. Tests compare the Spark output against them."""

from crosstally.llm import policies

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TERMS_SQL = rf"""regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, policies.URL_RULES))}),
located AS (
    SELECT
        page_id,
        {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT located.*, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_PASSAGE_REPORT = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS passage
    FROM placed
),
judged AS (
    SELECT doc_id, place, word, place + 20 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
        AS is_repeat
    FROM windows
),
kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    n_words,
    n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""

CONTAMINATION_REPORT = f"""
WITH items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
phrases AS (
    SELECT item_id, size,
        unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')))
            AS phrase
    FROM items
),
split AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')))
            AS phrase
    FROM split, (SELECT DISTINCT size FROM items)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
