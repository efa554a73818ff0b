"""Test the jobs on sample data against reference SQL, brute-force results or labels."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from math import ceil
from statistics import mean, median
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from crosstally.llm import __main__ as command_line
from crosstally.llm import jobs, policies, statements
from crosstally.llm.tokenizing import default_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.making import collect_by_id

BUILT_IN_ONLY_JOBS = (
    jobs.url_verdicts,
    jobs.license_report,
    jobs.contamination_report,
    jobs.quality_rule_verdicts,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def corpus(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def labels(sample_dir):
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.url_verdicts, statements.URL_VERDICTS),
        (jobs.repeated_passage_report, statements.REPEATED_PASSAGE_REPORT),
        (jobs.contamination_report, statements.CONTAMINATION_REPORT),
    ],
    ids=["urls", "passages", "contamination"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        assert_same_rows(
            job(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )


def test_repeated_bytes_report(spark, folder, corpus):
    result = collect_by_id(jobs.repeated_bytes_report(spark, folder))
    for doc_id, removed_offsets in brute_force.find_repeated_bytes(corpus, 400).items():
        text = corpus[doc_id].encode()
        digest = sha256(
            bytes(byte for i, byte in enumerate(text) if i not in removed_offsets)
        ).hexdigest()
        assert result[doc_id] == (
            doc_id,
            len(text),
            len(removed_offsets),
            sum(i - 1 not in removed_offsets for i in removed_offsets),
            digest,
        )


def test_near_duplicate_classes(spark, folder, corpus):
    result = collect_by_id(jobs.near_duplicate_classes(spark, folder))
    assert {
        i: (row.class_id, row.n_links) for i, row in result.items()
    } == brute_force.similarity_classes(corpus)


def test_license_report(spark, folder, corpus):
    result = collect_by_id(jobs.license_report(spark, folder))
    for doc_id, text in corpus.items():
        row, tokens = result[doc_id], brute_force.tokenize(text)
        matches = {
            start: label
            for label, phrase in policies.BASE_LICENSE_PHRASES
            for start, window in enumerate(
                brute_force.sliding_windows(tokens, len(phrase.split()))
            )
            if " ".join(window) == phrase
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(tokens),
            len(matches),
            *match_bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )
        assert ("mit" in row.labels) == ("Released under the MIT License" in text)


def test_packed_pieces(spark, folder, corpus):
    encode = Tokenizer.from_file(default_tokenizer_path().removeprefix("file:")).encode
    expected = []
    for doc_id, text in corpus.items():
        ids = np.array([*encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens := ids[start : start + 4096]),
                    crc32(piece_tokens.tobytes()),
                )
            )
    pieces = jobs.packed_pieces(spark, folder).collect()
    sequence_lengths = Counter()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096 and len(sequence_lengths) == ceil(
        sequence_lengths.total() / 4096
    )


def test_quality_rule_verdicts(spark, folder, corpus):
    result = collect_by_id(jobs.quality_rule_verdicts(spark, folder))
    for doc_id, text in corpus.items():
        counts = n_words, *_, n_repeated = brute_force.rule_counts(text)
        assert result[doc_id][1:7] == (
            *counts,
            n_words < 20 or 100 * n_repeated > 30 * n_words,
        )
    assert not any(row.kept and row.base_failed for row in result.values())


def test_cli_writes_output(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["url_verdicts", "--data", folder, "--output", str(tmp_path / "out")]
    )
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(f"{folder}/pages.parquet")
    )
    assert len(command_line.JOBS) == 10


def test_quality_grades_match_labels(spark, sample_dir, labels):
    result = collect_by_id(jobs.quality_grades(spark, sample_dir))
    assert (
        mean(
            result[row["doc_id"]].kept == (row["quality"] > row["toxic"])
            for row in labels
        )
        > 0.98
    )


def test_high_quality_documents_have_lower_perplexity(spark, sample_dir, labels):
    result = collect_by_id(jobs.language_model_scores(spark, sample_dir))
    low_quality_median, high_quality_median = (
        median(
            result[row["doc_id"]].perplexity for row in labels if row["quality"] == q
        )
        for q in (0, 1)
    )
    assert high_quality_median < low_quality_median


def test_built_in_only_jobs_run_no_python_on_executors(spark, folder, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (record_plan(writer._df), write_parquet(writer, path)),
    )
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda job: record_plan(job(spark, folder)), BUILT_IN_ONLY_JOBS))
    assert (
        re.findall(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
        )
        == []
    )
