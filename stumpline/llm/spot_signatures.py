"""Fingerprint documents by spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a common word, the anchor, and the chain of content words after it.
Anchors are frequent in prose and rare in menus or banners, so a fingerprint reflects
a page's main content rather than its boilerplate. It depends only on the text, so
fingerprints from different runs and corpora can be compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stumpline.llm import arrays, frames, text
from stumpline.llm.frames import checkpoint_and_release

# Articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be
    der die das den dem ein eine ist sind
    le la les un une est sont
    el los las una es son
    """.split())
# Other function words in those languages, skipped when building a chain.
STOP_WORDS = tuple("""
    and as at by for from in it not of on or that this to with
    als auf des für im mit nicht sich und von zu
    au dans de du en et par pas pour que qui sur
    al con del no para por se su y
    """.split())

_SIGNATURE_BITS = 48


@dataclass(frozen=True)
class SpotSigner:
    """Computes signatures from chains of ``chain`` content words, with a stride of ``distance``."""

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain: int = 3
    distance: int = 1

    def signatures(self, column: Column | str) -> Column:
        """Return the sorted, distinct signatures of the full text, each hashed to 48 bits.

        Words are runs of letters and digits, with A to Z lowercased. Chains are
        truncated at the end of the text. If a text has no anchors, every word starts
        a chain; if it has no words, the hash of its bytes is its only signature. Only
        null or empty text therefore yields an empty set.
        """
        return text.make_text_udf(self._sign, "array<long>")(column)

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add a ``signatures`` column computed from ``text``, replacing any column of that name."""
        with_signatures = frames.nest_input_columns(
            docs, self.signatures("text").alias("signatures")
        )
        return frames.restore_input_columns(
            with_signatures, signatures=col("signatures")
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes = words.hashes()
        row_idx = arrays.row_indices(words.bounds)
        is_anchor = _isin_words(hashes, self.anchors)
        is_content = ~(is_anchor | _isin_words(hashes, self.stop_words))
        has_anchor = arrays.reduce_rows(np.maximum, is_anchor, words.bounds)
        chain_starts = np.flatnonzero(is_anchor | ~has_anchor[row_idx])

        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_offsets = arrays.offsets_from_sizes(is_content)
        text_end = content_offsets[words.bounds[row_idx[chain_starts] + 1]]
        chain_hashes = hashes[chain_starts]
        for step in range(1, self.chain + 1):
            content_idx = content_offsets[chain_starts + 1] + step * self.distance - 1
            chain_hashes = (
                arrays.mix64(chain_hashes)
                + content_hashes[np.where(content_idx < text_end, content_idx, -1)]
            )

        wordless_rows = np.flatnonzero(
            (np.diff(words.bounds) == 0) & (np.diff(words.byte_bounds) > 0)
        )
        fallback_hashes = text.split_words(
            texts.take(wordless_rows), in_word=_all_bytes_mask
        ).hashes()
        offsets = np.searchsorted(chain_starts, words.bounds)
        chain_hashes = np.insert(chain_hashes, offsets[wordless_rows], fallback_hashes)
        offsets += np.searchsorted(wordless_rows, np.arange(len(offsets)))
        signatures = (arrays.mix64(chain_hashes) >> 64 - _SIGNATURE_BITS).view(np.int64)
        return arrays.to_list_array(*arrays.unique_per_row(signatures, offsets))


def signatures_to_hex(signatures: Column | str) -> Column:
    """Format a set of signatures as space-separated hexadecimal numbers."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(signatures: Column | str, threshold: float) -> Column:
    """Bucket sets by size so that pairs meeting ``threshold`` fall in the same or adjacent bands."""
    band_width = math.log(1 / threshold) + 1e-9
    return floor(log(greatest(size(signatures), lit(1))) / band_width)


def likeness(left: Column | str, right: Column | str, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two sets, or 1 if both are empty.

    Returns 0 without comparing elements if the size ratio is below ``threshold``.
    """
    sizes = size(left), size(right)
    intersection_size = size(array_intersect(left, right))
    jaccard = transform(
        array(intersection_size), lambda n: n / (sizes[0] + sizes[1] - n)
    )[0]
    return (
        when(greatest(*sizes) == 0, 1.0)
        .when(least(*sizes) / greatest(*sizes) < threshold, 0.0)
        .otherwise(jaccard)
    )


def find_matches(
    queries: DataFrame, corpus: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Run an exact similarity join between fingerprinted queries and a fingerprinted corpus.

    Both require ``doc_id`` and ``signatures``. Documents with identical signatures are
    deduplicated to their minimum id, so duplicates are not expanded into pairs. Returns
    ``query_id``, ``doc_id``, its number of ``copies`` and the ``likeness``. Empty
    and null sets match nothing. Only sets from the same or adjacent length partitions
    that share one of the query's rarest signatures are compared.
    """

    def deduplicate_by_signatures(docs: DataFrame) -> DataFrame:
        grouped = docs.where(size("signatures") > 0).groupBy("signatures")
        deduplicated = grouped.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        band = length_partition("signatures", threshold)
        return checkpoint_and_release(
            deduplicated.withColumns(
                {"serial": monotonically_increasing_id(), "band": band}
            )
        )

    query_sets = (
        deduplicate_by_signatures(queries)
        .drop("copies")
        .toDF("wanted", "query_id", "query", "band")
    )
    corpus_sets = deduplicate_by_signatures(corpus)
    inverted_index = corpus_sets.select(
        "serial", "band", explode("signatures").alias("signature")
    )

    # Prefix filter: a match lacks at most this many query signatures, so probing one more finds it.
    max_missing = floor(size("ranked") * (1 - threshold) + 1e-9).cast("int")
    probes = (
        query_sets.select("query", "band", explode("wanted").alias("signature"))
        .join(
            checkpoint_and_release(inverted_index.groupBy("signature").count()),
            "signature",
            "left",
        )
        .groupBy("query", "band")
        .agg(sort_array(collect_list(struct("count", "signature"))).alias("ranked"))
        .select("query", "band", inline(F.slice("ranked", 1, max_missing + 1)))
        .withColumn("band", explode(sequence(col("band") - 1, col("band") + 1)))
    )
    candidates = (
        probes.join(inverted_index, ["signature", "band"])
        .select("query", "serial")
        .distinct()
    )
    similarity = likeness("wanted", "signatures", threshold).alias("likeness")
    pairs = candidates.join(query_sets, "query").join(corpus_sets, "serial")
    return pairs.select("query_id", "doc_id", "copies", similarity).where(
        f"likeness >= {threshold}D"
    )


def _tokenize(texts: pa.Array) -> text.Words:
    return text.split_words(texts, lower=True, in_word=text.is_alphanumeric)


def _all_bytes_mask(data: np.ndarray) -> np.ndarray:
    return np.ones(len(data), bool)


def _isin_words(hashes: np.ndarray, words: tuple[str, ...]) -> np.ndarray:
    return pd.Index(hashes).isin(_tokenize(pa.array(words, pa.string())).hashes())
