"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context becomes a state of the tree if it is frequent and a divergence test shows that
its next-token distribution differs from that of its suffix. Each token is scored using
the longest preceding context in the tree.

Counts cover the whole training corpus, and the frequency threshold does not scale with
corpus size. The tree therefore grows with the corpus and is stored as one DataFrame per
level, where level ``n`` holds the n-grams of ``n + 1`` tokens. Each chunk of texts is
scored by looking up only the n-grams it contains. N-grams are compared and partitioned
by 64-bit hash and deduplicated per chunk, so common words and phrases do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    greatest,
    lit,
    log,
    log10,
    octet_length,
    pmod,
    xxhash64,
)

from stumpline.llm import arrays, frames, text
from stumpline.llm.frames import checkpoint_and_release
from stumpline.operators.stages import spread, union_all

_END_TOKEN = 0
# The key of the empty context.
_ROOT_KEY = 1
_ROOT_PSEUDOCOUNT = 0.1
# Smoothing: the absolute discount per count, and the prior weight of the suffix's distribution.
_DISCOUNT = 0.75
_PRIOR_DRAWS = 50
_TEXT_BYTES_PER_SLICE = 32 << 20
_TEXT_BYTES_PER_CHUNK = 8 << 20
# Lookup data is several times larger than the text, so score in passes to limit disk usage.
_TEXT_BYTES_PER_TURN = 64 << 20
_MOST_TURNS = 6
_ENTRY_DTYPES = {"key": np.int64, "listed": np.float64, "backoff": np.float64}
_PACKED_ENTRIES_SCHEMA = "key binary, listed binary, backoff binary"

Batches = Iterable[pa.RecordBatch]


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit lowercased word hashes plus an end token, as a ragged array."""
    words = text.split_words(texts, lower=True)
    tokens = np.insert(words.hashes().view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


class Entries:
    """An in-memory lookup table for a subset of the tree's n-grams.

    ``listed`` is the log10 probability of an n-gram's last token given its context, or
    NaN if the context is not a state. ``backoff`` is the log10 backoff weight for tokens
    with no explicit probability in the n-gram's own state, or 0 if it is not a state.
    """

    def __init__(
        self, key: np.ndarray, listed: np.ndarray, backoff: np.ndarray
    ) -> None:
        self.keys = pd.Index(key)
        # Missing keys map to index -1, which selects the appended defaults.
        self.listed = np.append(listed, np.nan)
        self.backoff = np.append(backoff, 0)

    @classmethod
    def unpack(cls, cells: pa.Table) -> Entries:
        """Deserialize entries from packed binary rows. An empty table yields no entries."""
        return cls(
            *(
                _binary_to_ragged(cells[name], dtype)[0]
                for name, dtype in _ENTRY_DTYPES.items()
            )
        )


@dataclass(frozen=True)
class SuffixTree:
    """The states needed to score a set of texts, with their next-token distributions.

    A state stores explicit probabilities for its frequent next tokens. The remaining
    probability mass is split among the other tokens in proportion to the suffix
    state's distribution, so every distribution sums to 1.
    """

    entries: Entries
    max_context: int
    root_total: float

    def log_chances(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the in-vocabulary mask and the unigram and longest-context log10 probabilities."""
        log_probs = math.log10(_ROOT_PSEUDOCOUNT / self.root_total)
        backoff = 0
        for level, (is_valid, keys, _, _) in enumerate(
            _iter_ngram_levels(tokens, bounds, self.max_context)
        ):
            indices = np.where(is_valid, self.entries.keys.get_indexer(keys), -1)
            ngram_log_probs = self.entries.listed[indices]
            log_probs = np.where(
                np.isnan(ngram_log_probs), log_probs + backoff, ngram_log_probs
            )
            backoff = np.roll(self.entries.backoff[indices], 1)
            if level == 0:
                is_known = indices >= 0
                unigram_log_probs = log_probs
        return is_known, unigram_log_probs, log_probs


@dataclass(frozen=True)
class LanguageModel:
    """The full tree, stored as one DataFrame of entries per level.

    ``buckets`` is the number of hash buckets needed for each to fit in a task's memory.
    """

    levels: list[DataFrame]
    buckets: int
    train_tokens: int
    root_total: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute ``score``, the log10 probability of the full ``text``, for each row of ``docs``.

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training)
        and ``base_score`` (the unigram score). Null text is treated as empty and
        has only the end token. Every row is scored, even if its ID is null or
        duplicated. Other columns are ignored. Empty input yields empty output.
        """
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
        cores = docs.sparkSession.sparkContext.defaultParallelism
        num_passes = min(_MOST_TURNS, math.ceil(total_bytes / _TEXT_BYTES_PER_TURN))
        num_chunks = cores * math.ceil(
            total_bytes / num_passes / cores / _TEXT_BYTES_PER_CHUNK
        )
        num_buckets = max(self.buckets, num_chunks)
        packed_entries = checkpoint_and_release(
            _pack_entries(union_all(self.levels), num_buckets)
        )

        shard_id = pmod(xxhash64("doc_id", "text"), lit(num_passes * num_chunks))
        chunk_id = floor(shard_id / num_passes).cast("int").alias("chunk")
        scored_dfs = []
        for pass_index in range(num_passes):
            texts = docs.where(shard_id % num_passes == pass_index).select(
                chunk_id, "doc_id", "text"
            )
            scored_dfs.append(
                checkpoint_and_release(
                    self._score_chunks(texts, num_chunks, packed_entries, num_buckets)
                )
            )
        return union_all(scored_dfs)

    def _score_chunks(
        self,
        texts: DataFrame,
        num_chunks: int,
        packed_entries: DataFrame,
        num_buckets: int,
    ) -> DataFrame:
        """Look up each chunk's n-grams in the bucketed entries, then score the chunk."""
        max_context = len(self.levels) - 1
        root_total = self.root_total

        def build_requests(chunk: pa.Table) -> pa.Table:
            keys = _distinct_keys(chunk["text"].combine_chunks(), max_context)
            cells = pa.table(
                frames.pack_into_buckets(keys.view(np.uint64), num_buckets, wanted=keys)
            )
            return cells.append_column(
                "chunk", pa.repeat(chunk["chunk"][0], len(cells))
            )

        def score_chunk(chunk: pa.Table, cells: pa.Table) -> pa.Table:
            scores = _scored(
                chunk, SuffixTree(Entries.unpack(cells), max_context, root_total)
            )
            arrays.release_memory()
            return scores

        grouped_texts = texts.repartitionById(num_chunks, "chunk").groupBy("chunk")
        requests = grouped_texts.applyInArrow(
            build_requests, "bucket int, wanted binary, chunk int"
        )
        cells = requests.unionByName(packed_entries, allowMissingColumns=True)
        matched_entries = frames.reduce_buckets(
            cells, _look_up_entries, f"chunk int, {_PACKED_ENTRIES_SCHEMA}"
        )
        cogrouped = grouped_texts.cogroup(
            matched_entries.repartitionById(num_chunks, "chunk").groupBy("chunk")
        )
        score_schema = "n_tokens long, n_known long, base_score double, score double"
        return cogrouped.applyInArrow(
            score_chunk, f"doc_id {dict(texts.dtypes)['doc_id']}, {score_schema}"
        )


def train_suffix_tree(
    docs: DataFrame, max_context: int = 3, min_count: int = 5
) -> LanguageModel:
    """Train a model on the ``text`` column of ``docs``, with one pass per context length.

    Tokens are ASCII-lowercased words plus one end token per text. Null text is treated
    as empty, and duplicate rows are counted separately. A token with count ``c`` has
    unigram probability ``(c + 0.1) / (N + 0.1 * (V + 1))``, given ``N`` tokens and
    vocabulary size ``V``. An n-gram is frequent if it occurs at least ``min_count``
    times, regardless of corpus size. A context is retained if its divergence exceeds
    the Bayesian information criterion (BIC) penalty. If ``docs`` is empty, every token
    is out of vocabulary.
    """
    texts = spread(docs.select("text"))
    num_buckets = frames.bucket_count(docs)
    # The longest n-grams need the most disk, so count them before anything else is checkpointed.
    ngram_counts = [
        checkpoint_and_release(_count_ngrams(texts, n, num_buckets, min_count))
        for n in range(max_context, 0, -1)
    ]
    vocabulary = checkpoint_and_release(
        _count_ngrams(texts, 0, num_buckets, at_least=1).select("key", "count")
    )
    num_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    root_total = num_tokens + _ROOT_PSEUDOCOUNT * (vocab_size + 1)
    unigram_prob = (col("count") + _ROOT_PSEUDOCOUNT) / root_total

    root_columns = {
        "suffix": lit(_ROOT_KEY),
        "observed": unigram_prob,
        "chance": unigram_prob,
    }
    probs_by_level = [vocabulary.withColumns(root_columns)]
    while ngram_counts:
        lower_order = probs_by_level[-1].where(col("count") >= min_count)
        probs_by_level.append(
            checkpoint_and_release(
                _smooth_probabilities(ngram_counts.pop(), lower_order)
            )
        )

    levels = []
    child_states = docs.sparkSession.createDataFrame(
        [], "key long, parent long, backoff double"
    ).limit(0)
    for ngrams in reversed(probs_by_level[1:]):
        states = checkpoint_and_release(
            _select_states(ngrams, child_states, evidence=math.log(num_tokens + 1) / 2)
        )
        retained_ngrams = ngrams.join(
            states.selectExpr("key AS context"), "context", "semi"
        )
        levels.append(_build_entries(retained_ngrams, child_states))
        child_states = states
    levels.append(_build_entries(probs_by_level[0], child_states))
    return LanguageModel(levels[::-1], num_buckets, num_tokens, root_total)


def _ngram_key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash the context key (all but the last token) with the suffix key (all but the first)."""
    combined = contexts.view(np.uint64) * arrays.GOLDEN_RATIO_64 + suffixes.view(
        np.uint64
    )
    return arrays.mix64(combined).view(np.int64)


def _iter_ngram_levels(
    tokens: np.ndarray, bounds: np.ndarray, max_level: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per level, a mask of valid n-gram end positions and the keys, contexts and suffixes."""
    position = arrays.concat_ranges(0, np.diff(bounds))
    contexts = np.full_like(tokens, _ROOT_KEY)
    suffixes = tokens
    for level in range(max_level + 1):
        keys = _ngram_key(contexts, suffixes)
        # An n-gram may start one token before its text, since that is always an end token.
        yield position >= level - 1, keys, contexts, suffixes
        contexts, suffixes = np.roll(keys, 1), keys


def _extract_ngrams(
    tokens: np.ndarray, bounds: np.ndarray, level: int
) -> list[np.ndarray]:
    """Return the key, context and suffix of every n-gram occurrence at the given level."""
    *_, (is_valid, *columns) = _iter_ngram_levels(tokens, bounds, level)
    return [column[is_valid] for column in columns]


def _count_ngrams(
    texts: DataFrame, level: int, num_buckets: int, at_least: int
) -> DataFrame:
    """Count the n-grams at the given level, keeping those with ``count >= at_least``."""

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            for part in text.iter_slices(batch["text"], _TEXT_BYTES_PER_SLICE):
                part_texts = batch["text"][part]
                ngrams = (
                    _extract_ngrams(*tokenize(part_texts[rows]), level)
                    for rows in text.iter_slices(part_texts)
                )
                keys, contexts, suffixes = map(np.concatenate, zip(*ngrams))
                indices, counts = _sum_by_key(keys, np.ones(len(keys), np.int32))
                columns = {"context": contexts[indices], "suffix": suffixes[indices]}
                partition_keys = keys[indices].view(np.uint64)
                counts = counts.astype(np.int32)
                yield frames.pack_into_buckets(
                    partition_keys, num_buckets, **columns, count=counts
                )

    def merge_counts(cells: pa.Table) -> pa.Table:
        context, suffix = (
            frames.unpack(cells, name, np.int64) for name in ("context", "suffix")
        )
        key = _ngram_key(context, suffix)
        indices, counts = _sum_by_key(key, frames.unpack(cells, "count", np.int32))
        indices = indices[counts >= at_least]
        counts = counts[counts >= at_least]
        return pa.table(
            dict(
                key=key[indices],
                context=context[indices],
                suffix=suffix[indices],
                count=counts,
            )
        )

    cells = texts.mapInArrow(
        compute_partial_counts,
        "bucket int, context binary, suffix binary, count binary",
    )
    return frames.reduce_buckets(
        cells, merge_counts, "key long, context long, suffix long, count long"
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key."""
    order, sorted_keys = arrays.argsort_hashes(keys)
    group_starts = arrays.run_offsets(sorted_keys)[:-1]
    return order[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )


def _smooth_probabilities(ngram_counts: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add each n-gram's empirical (``observed``) and smoothed (``chance``) probability.

    The corresponding values for its suffix are added as ``expected`` and ``inherited``.
    """
    contexts = lower_order.selectExpr(
        "key AS context", "suffix AS parent", "count AS total"
    )
    suffixes = lower_order.selectExpr(
        "key AS suffix", "observed AS expected", "chance AS inherited"
    )
    smoothed_count = col("count") - _DISCOUNT + _PRIOR_DRAWS * col("inherited")
    return (
        ngram_counts.join(contexts, "context")
        .join(suffixes, "suffix")
        .withColumn("observed", col("count") / col("total"))
        .withColumn("chance", smoothed_count / (col("total") + _PRIOR_DRAWS))
    )


def _select_states(
    ngrams: DataFrame, child_states: DataFrame, evidence: float
) -> DataFrame:
    """Select the contexts whose count-weighted Kullback-Leibler divergence meets the threshold.

    The ``parent`` (suffix) of each child state is always retained, even if it fails the test.
    """

    def remaining_mass(prob_column: str) -> Column:
        return greatest(1 - F.sum(prob_column), lit(1e-15))

    divergence = expr("sum(observed * ln(observed / expected))")
    divergence += remaining_mass("observed") * log(
        remaining_mass("observed") / remaining_mass("expected")
    )
    candidates = ngrams.groupBy(col("context").alias("key")).agg(
        first("parent").alias("parent"),
        log10(remaining_mass("chance") / remaining_mass("inherited")).alias("backoff"),
        (first("total") * divergence >= evidence * count("*")).alias("diverges"),
    )
    parents = (
        child_states.selectExpr("parent AS key")
        .distinct()
        .withColumn("needed", lit(True))
    )
    return (
        candidates.join(parents, "key", "left")
        .where("diverges OR needed")
        .drop("diverges", "needed")
    )


def _build_entries(listed: DataFrame, states: DataFrame) -> DataFrame:
    """Build a level's entries by full outer joining n-gram probabilities and backoff weights."""
    log_probs = listed.select("key", log10("chance").alias("listed"))
    entries = log_probs.join(states.select("key", "backoff"), "key", "full")
    return entries.fillna({"listed": math.nan, "backoff": 0.0})


def _pack_entries(entries: DataFrame, num_buckets: int) -> DataFrame:
    """Pack the entries into binary rows, assigning each to a ``bucket`` by key."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in frames.coalesce_batches(batches, _TEXT_BYTES_PER_SLICE):
            columns = {name: batch[name].to_numpy() for name in _ENTRY_DTYPES}
            yield frames.pack_into_buckets(
                columns["key"].view(np.uint64), num_buckets, **columns
            )

    return entries.mapInArrow(pack_batches, f"bucket int, {_PACKED_ENTRIES_SCHEMA}")


def _distinct_keys(texts: pa.Array, max_context: int) -> np.ndarray:
    """Return the distinct keys of the texts' n-grams across all levels."""
    levels_by_slice = (
        _iter_ngram_levels(*tokenize(texts[part]), max_context)
        for part in text.iter_slices(texts)
    )
    keys = np.concatenate(
        [
            keys[is_valid]
            for levels in levels_by_slice
            for is_valid, keys, _, _ in levels
        ]
    )
    keys.sort()
    return keys[arrays.run_offsets(keys)[:-1]]


def _look_up_entries(cells: pa.Table) -> pa.Table:
    """Look up the ``wanted`` keys in a bucket and return the matches, packed per ``chunk``."""
    entries, (requested_keys, bounds) = Entries.unpack(cells), _binary_to_ragged(
        cells["wanted"], np.int64
    )
    indices = entries.keys.get_indexer(requested_keys)
    matched = np.flatnonzero(indices >= 0)
    indices, bounds = indices[matched], np.searchsorted(matched, bounds)
    columns = requested_keys[matched], entries.listed[indices], entries.backoff[indices]
    packed = {
        name: arrays.to_binary(values, bounds)
        for name, values in zip(_ENTRY_DTYPES, columns)
    }
    return pa.table({"chunk": cells["chunk"], **packed}).filter(np.diff(bounds) > 0)


def _scored(chunk: pa.Table, tree: SuffixTree) -> pa.Table:
    """Score each document in a chunk using the subset of the tree fetched for it."""
    texts = chunk["text"].combine_chunks()
    doc_totals = []
    for part in text.iter_slices(texts):
        tokens, bounds = tokenize(texts[part])
        per_token = tree.log_chances(tokens, bounds)
        doc_totals.append(
            [
                np.diff(bounds),
                *(arrays.reduce_rows(np.add, values, bounds) for values in per_token),
            ]
        )
    column_names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    return pa.table(
        [chunk["doc_id"], *map(np.concatenate, zip(*doc_totals))], column_names
    )


def _binary_to_ragged(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret a binary column as ``dtype`` values and row offsets. Null rows are empty."""
    data, bounds = arrays.from_binary(column.combine_chunks())
    return data.view(dtype), bounds // np.dtype(dtype).itemsize
