"""Document scoring by pseudo-likelihood under a masked language model trained on the same corpus.

The probability of a word given its left and right context has two factors. The network predicts the word's token:
frequent words have dedicated tokens, while rare words map to shared word-shape tokens. The probability of the word
given that token comes from exact word counts. The count table grows with the corpus and is accessed through a join, so
the vocabulary size is unbounded.

Training is data-parallel: each task runs gradient descent on its partition, and the weights are averaged by tree
reduction after each shard of the corpus. All documents are used. Only the network (about 1 MB) is collected to the
driver or broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm import arrays
from crosstally.llm.batches import map_batches, slice_text_batches
from crosstally.llm.corpus import select_texts
from crosstally.llm.window_network import (
    VOCABULARY_SIZE,
    ForwardPass,
    build_contexts,
    init_parameters,
)
from crosstally.storage.scratch import materialize

NUM_SHAPE_TOKENS = 1024
NUM_WORD_TOKENS = VOCABULARY_SIZE - NUM_SHAPE_TOKENS
TRAINED_AT_ONCE = 2000
SCORED_AT_ONCE = 2000
COUNTED_AT_ONCE = 1 << 21
LEARNING_RATE, DECAY = 0.01, 0.99

_REDUCE_FAN_IN = 16
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.int64(), "count": pa.int64()})
_WEIGHTED_PARAMS_SCHEMA = pa.schema({"weighted": pa.binary()})
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "by_network": pa.float64(),
        "rare_words": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Network:
    """Network weights, the ``words`` with dedicated tokens, and each token's normalization constant (``shares``).

    Words without a dedicated token use add-one smoothing, so an unseen word has a pseudocount of 1.
    """

    words: np.ndarray
    shares: np.ndarray
    parameters: np.ndarray

    def tokens(self, word_hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to token IDs."""
        vocab_indices = (
            pc.index_in(pa.array(word_hashes), pa.array(self.words))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            vocab_indices >= 0,
            vocab_indices,
            NUM_WORD_TOKENS + (word_hashes & (NUM_SHAPE_TOKENS - 1)),
        ).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``count`` of each hashed ``word`` in the training corpus."""

    network: Network
    word_counts: DataFrame


def train_language_model(
    docs: DataFrame,
    epochs: int = 1,
    parts: int = 4,
    masked_share: float = 0.15,
    seed: int = 0,
) -> LanguageModel:
    """Train on all documents, masking and predicting a ``masked_share`` fraction of each text's words per epoch.

    Weights are averaged ``parts`` times per epoch and depend on both ``seed`` and the partitioning of ``docs``.
    A corpus with no words produces a uniform model.
    """
    corpus = select_texts(docs)
    partial_counts = map_batches(corpus, _count_words, _WORD_COUNT_SCHEMA)
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    network = _init_network(word_counts, seed)
    for epoch, shard_id in product(range(epochs), range(parts)):
        train_fn = partial(
            _train_partition,
            network=network,
            masked_share=masked_share,
            seed=(seed, epoch),
        )
        shard = corpus.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == shard_id)
        weighted_sum = _tree_sum(map_batches(shard, train_fn, _WEIGHTED_PARAMS_SCHEMA))
        if weighted_sum[-1]:
            network = replace(
                network,
                parameters=(weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32),
            )
    return LanguageModel(network, word_counts)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_words, log_likelihood, perplexity`` for each document.

    ``log_likelihood`` sums the natural log-probability of each word given the two words on either side. Words are
    split on ASCII whitespace. Lower ``perplexity`` means the text is more similar to the training corpus.

    Texts with no words, including nulls, have a log-likelihood of 0 and a null perplexity. Identical texts get the same
    score up to rounding error. See :mod:`crosstally.llm.corpus` for how malformed rows are handled.
    """
    scores = map_batches(
        select_texts(docs),
        partial(_score_batches, network=model.network),
        _SCORE_SCHEMA,
    )
    # Attach document totals to the first exploded row only. Frequent words (the hot keys) skip the join.
    totals = F.when(F.zeroifnull("place") == 0, F.struct("n_words", "by_network"))
    log_likelihood = F.sum("totals.by_network") + F.sum(F.log1p(F.zeroifnull("count")))
    return (
        scores.select("*", F.posexplode_outer("rare_words").alias("place", "word"))
        .select("doc_id", "word", totals.alias("totals"))
        .join(model.word_counts, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("totals.n_words").alias("n_words"),
            log_likelihood.alias("log_likelihood"),
        )
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_words")))
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text bounds.

    The low bits of each hash encode the word's shape: its bucketed length, first byte's high bits and last byte.
    """
    data, bounds = arrays.text_bytes(texts)
    starts, stops, word_bounds = arrays.split_words(data, bounds)
    shapes = (np.minimum(stops - starts, 16) >> 1 << 8 | data[starts] >> 5) << 8 | data[
        stops - 1
    ]
    shape_mask = np.uint64(NUM_SHAPE_TOKENS - 1)
    word_hashes = (
        arrays.span_hashes(data, starts, stops) & ~shape_mask
        | arrays.mix_bits(shapes.view(np.uint64)) & shape_mask
    )
    return word_hashes.view(np.int64), word_bounds


def _init_network(word_counts: DataFrame, seed: int) -> Network:
    """Initialize a network that predicts the unigram token distribution."""
    top_words = (
        word_counts.orderBy(F.desc("count"), "word").limit(NUM_WORD_TOKENS).collect()
    )
    shape_stats = (
        word_counts.groupBy(F.pmod("word", F.lit(NUM_SHAPE_TOKENS)))
        .agg(F.sum("count"), F.count("*"))
        .collect()
    )

    token_counts = np.zeros(VOCABULARY_SIZE)
    normalizers = np.ones(VOCABULARY_SIZE)
    for shape, count, n_distinct in shape_stats:
        token_counts[NUM_WORD_TOKENS + shape] = count
        normalizers[NUM_WORD_TOKENS + shape] += count + n_distinct
    for token, (word, count) in enumerate(top_words):
        token_counts[token] = count
        token_counts[NUM_WORD_TOKENS + word % NUM_SHAPE_TOKENS] -= count
        normalizers[NUM_WORD_TOKENS + word % NUM_SHAPE_TOKENS] -= count + 1
    return Network(
        np.array([word for word, _ in top_words], np.int64),
        normalizers,
        init_parameters(token_counts, seed),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_batches = (
        _hash_words(batch["text"])[0] for batch in slice_text_batches(batches)
    )
    for word_hashes in _rebatch(hash_batches, COUNTED_AT_ONCE):
        yield pa.record_batch(
            list(np.unique(word_hashes, return_counts=True)), _WORD_COUNT_SCHEMA
        )


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    network: Network,
    masked_share: float,
    seed: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    """Run RMSprop on one partition and yield the weights scaled by the example count, with that count appended."""
    rng = np.random.default_rng(seed)

    def sample_masked_examples(batch: pa.RecordBatch) -> np.ndarray:
        word_hashes, bounds = _hash_words(batch["text"])
        tokens = network.tokens(word_hashes)
        masked_indices = np.flatnonzero(rng.random(len(word_hashes)) < masked_share)
        return np.column_stack(
            [
                tokens[masked_indices],
                build_contexts(tokens, bounds).take(masked_indices, axis=0),
            ]
        )

    parameters = network.parameters.copy()
    avg_sq_grad = np.zeros_like(network.parameters)
    steps = 0
    n_examples = 0
    for buffer in _rebatch(
        map(sample_masked_examples, slice_text_batches(batches)), 64 * TRAINED_AT_ONCE
    ):
        shuffled = buffer.take(rng.permutation(len(buffer)), axis=0)
        for minibatch in np.array_split(
            shuffled, math.ceil(len(buffer) / TRAINED_AT_ONCE)
        ):
            gradient = ForwardPass(
                parameters, minibatch[:, 1:], minibatch[:, 0]
            ).gradient()
            steps = steps + 1
            n_examples = n_examples + len(minibatch)
            avg_sq_grad += max(1 - DECAY, 1 / steps) * (gradient**2 - avg_sq_grad)
            parameters -= (
                LEARNING_RATE * gradient / (np.sqrt(avg_sq_grad) + 1 / len(minibatch))
            )
    if n_examples:
        yield pa.record_batch(
            [[(np.append(parameters, 1.0) * n_examples).tobytes()]],
            _WEIGHTED_PARAMS_SCHEMA,
        )


def _tree_sum(vectors: DataFrame) -> np.ndarray:
    """Sum the per-task vectors by tree reduction. Return ``[0.0]`` if there are none."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vectors = (
            np.frombuffer(vector)
            for batch in batches
            for vector in batch["weighted"].to_pylist()
        )
        yield pa.record_batch(
            [[sum(local_vectors, np.zeros(1)).tobytes()]], _WEIGHTED_PARAMS_SCHEMA
        )

    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        n_partitions = math.ceil(n_partitions / _REDUCE_FAN_IN)
        vectors = map_batches(
            vectors.repartition(n_partitions), sum_partition, _WEIGHTED_PARAMS_SCHEMA
        )
        if n_partitions == 1:
            (total,) = vectors.collect()
            return np.frombuffer(total.weighted)


def _score_batches(
    batches: Iterable[pa.RecordBatch], network: Network
) -> Iterator[pa.RecordBatch]:
    """Yield each text's log-likelihood assuming smoothed counts of 1, plus the rare words that need a count lookup."""
    base_log_probs = -np.log(network.shares)
    for batch in slice_text_batches(batches):
        word_hashes, bounds = _hash_words(batch["text"])
        tokens = network.tokens(word_hashes)
        contexts = build_contexts(tokens, bounds)
        scores = base_log_probs.take(tokens)
        for chunk in (
            slice(start, start + SCORED_AT_ONCE)
            for start in range(0, len(tokens), SCORED_AT_ONCE)
        ):
            scores[chunk] += ForwardPass(
                network.parameters, contexts[chunk], tokens[chunk]
            ).log_probabilities()
        doc_scores = np.bincount(
            arrays.bounds_to_text_indices(bounds), scores, len(batch)
        ).astype(float)
        rare_indices = np.flatnonzero(tokens >= NUM_WORD_TOKENS)
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, bounds), word_hashes[rare_indices]
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(bounds), doc_scores, rare_words], _SCORE_SCHEMA
        )


def _rebatch(chunks: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of at least ``min_rows`` rows. The last may be smaller but is never empty."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (count := count + len(chunk)) >= min_rows:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
