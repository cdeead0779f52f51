"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Every link is found by traversing signature trees (see ``signature_trees``) over
blocks of bounded size. Spark decides which sets must be compared in a block:

1. Identical sets are deduplicated. Each set keeps only the shingles it shares with
   another set, and is pruned if too few remain to reach the threshold. Most are.
2. The rest are partitioned into *home* blocks by family, and linked within each block.
   A large family spans many blocks, with its most central set replicated to each.
3. Linked sets must share one of their rarest shingles (the prefix filter). Where
   such a shingle still spans several components, the sets outside the largest
   probe the blocks of the others. This finds every link that step 2 missed.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    mode,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stumpline.llm import arrays, frames, signature_trees, text
from stumpline.llm.frames import ROW_KEY, checkpoint_and_release
from stumpline.operators.graphs import connected_components
from stumpline.operators.stages import spread

_SET_KEY = ["digest", "size"]
_SET_SCHEMA = "digest long, size int, shingles array<long>"
_POSTINGS_SCHEMA = "bucket int, shingle binary, digest binary, size binary"
_TEXT_BYTES_PER_SLICE = 4 << 20
# A set with more shingles than this counts as multiple sets towards its block's size.
_SHINGLES_PER_SLOT = 1024


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, block_sets: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    A document's set holds its distinct n-grams of ``width`` words, with A to Z
    lowercased; a shorter text is a single shingle. Two documents are linked if their
    intersection is at least ``percent`` of their union. ``component_id`` is the
    smallest id in the connected component. ``block_sets`` limits the work per task
    and does not affect the result.

    A null text, or one without words, has an empty set and is never linked. Long
    texts are not truncated. Each row counts as a document, even if its id is null or
    duplicated; a component with only null ids has a null id. Other columns are
    ignored. Empty input returns an empty result.
    """
    return _assign_duplicate_groups(docs, width, percent, block_sets).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, block_sets: int = 512
) -> DataFrame:
    """Keep one row, with all its columns, from each group of ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last; a hash of the text breaks ties.
    Rows with the same id and text are deduplicated, even if they have no words.
    """
    grouped_df = _assign_duplicate_groups(docs, width, percent, block_sets)
    canonical_keys = grouped_df.where(col("keeper") == col("claim")).select(*ROW_KEY)
    canonical_df = frames.nest_input_columns(docs, *frames.row_key()).join(
        canonical_keys, ROW_KEY, "semi"
    )
    return frames.restore_input_columns(canonical_df.dropDuplicates(ROW_KEY))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a ragged array."""
    words = text.split_words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the width still yields a shingle.
    starts = words.bounds + (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = words.hashes()
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = arrays.ngram_hashes(padded, width)[
        arrays.concat_ranges(starts[:-1], shingle_counts)
    ]
    return arrays.unique_per_row(shingles, arrays.offsets_from_sizes(shingle_counts))


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    digest = arrays.reduce_rows(np.add, shingles, bounds).view(np.int64)
    return {"digest": digest, "size": np.diff(bounds).astype(np.int32)}


def _assign_duplicate_groups(
    docs: DataFrame, width: int, percent: int, block_sets: int
) -> DataFrame:
    """Return each row's keys, its sort key (``claim``) and its group's minimum (``keeper``)."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "the width must be positive and the threshold from 1 to 100 percent"
        )
    texts = spread(docs.select("doc_id", "text"))
    candidates = _find_candidate_sets(texts, width, percent, frames.bucket_count(docs))
    labelled_sets = _link_within_blocks(
        _sort_shingles_by_frequency(candidates, percent), percent, block_sets
    )
    edges = _link_across_blocks(
        labelled_sets,
        _find_candidate_blocks(labelled_sets, percent),
        percent,
        block_sets,
    )
    vertices = edges.select(explode(array(*edges.columns)).alias("label")).distinct()
    label_components = checkpoint_and_release(connected_components(vertices, edges))
    components = labelled_sets.join(label_components, "label", "left").select(
        *_SET_KEY, coalesce("component", "label").alias("component")
    )

    set_key_udf = text.make_text_udf(
        lambda chunk: arrays.to_struct(**_set_keys(*shingle_sets(chunk, width))),
        "digest long, size int",
    )
    keyed_df = texts.select(
        "doc_id", *frames.row_key(), set_key_udf("text").alias("own")
    )
    group_key = coalesce("component", "digest"), col("size") * isnull("component").cast(
        "int"
    )
    members = checkpoint_and_release(
        keyed_df.select("doc_id", *ROW_KEY, "own.*")
        .join(components, _SET_KEY, "left")
        .withColumns(dict(zip(["group", "unlinked_size"], group_key)))
        .withColumn(
            "claim", struct(isnull("doc_id").alias("last"), "doc_id", "text_key")
        )
    )
    groups = checkpoint_and_release(
        members.where("size > 0")
        .groupBy("group", "unlinked_size")
        .agg(F.min("claim").alias("keeper"), count("*").alias("component_size"))
        .where("component_size > 1")
    )
    singleton_defaults = {"keeper": col("claim"), "component_size": lit(1)}
    return members.join(groups, ["group", "unlinked_size"], "left").withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def _find_candidate_sets(
    texts: DataFrame, width: int, percent: int, num_buckets: int
) -> DataFrame:
    """Return the distinct sets with enough shared shingles to match, keeping only those shingles."""

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text.iter_slices(batch["text"], _TEXT_BYTES_PER_SLICE):
                yield _build_postings(batch["text"][row_slice], width, num_buckets)

    postings = texts.select("text").mapInArrow(
        emit_postings, f"{_POSTINGS_SCHEMA}, shared binary"
    )
    shared_postings = frames.reduce_buckets(
        postings,
        lambda cells: _filter_shared_postings(cells, num_buckets),
        _POSTINGS_SCHEMA,
    )
    return checkpoint_and_release(
        frames.reduce_buckets(shared_postings, _postings_to_sets, _SET_SCHEMA).where(
            _prefix_length(percent) > 0
        )
    )


def _build_postings(texts: pa.Array, width: int, num_buckets: int) -> pa.RecordBatch:
    sets = [
        shingle_sets(texts[row_slice], width) for row_slice in text.iter_slices(texts)
    ]
    shingle = np.concatenate([shingles for shingles, _ in sets])
    bounds = arrays.offsets_from_sizes(
        np.concatenate([np.diff(slice_bounds) for _, slice_bounds in sets])
    )
    keys = _set_keys(shingle, bounds)
    distinct_idx = np.unique(keys["digest"], return_index=True)[1]
    sizes = keys["size"][distinct_idx]
    shingle = shingle[arrays.concat_ranges(bounds[distinct_idx], sizes)]
    posting_keys = {
        name: np.repeat(values[distinct_idx], sizes) for name, values in keys.items()
    }

    # A shingle seen twice here is known to be shared. One posting carries that flag to its
    # bucket and the rest are salted, so a shingle found in most documents does not cause skew.
    left_idx, right_idx = _find_adjacent_duplicates(shingle)
    is_shared = np.zeros(len(shingle), bool)
    partition_key = shingle.copy()
    is_shared[left_idx] = is_shared[right_idx] = True
    partition_key[right_idx] ^= posting_keys["digest"][right_idx].view(np.uint64)
    return frames.pack_into_buckets(
        partition_key, num_buckets, shingle=shingle, **posting_keys, shared=is_shared
    )


def _find_adjacent_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of equal values that are adjacent in sorted order."""
    order = np.argsort(values).astype(np.uint32)
    sorted_values = values[order]
    is_duplicate = sorted_values[1:] == sorted_values[:-1]
    return order[:-1][is_duplicate], order[1:][is_duplicate]


def _filter_shared_postings(cells: pa.Table, num_buckets: int) -> pa.Table:
    """Return the distinct postings of shingles found in multiple sets, bucketed by set."""
    shingle = frames.unpack(cells, "shingle", np.int64)
    left_idx, right_idx = _find_adjacent_duplicates(shingle)
    digest = frames.unpack(cells, "digest", np.int64)
    is_shared = frames.unpack(cells, "shared", bool)
    run_bounds = arrays.run_offsets(shingle[right_idx])
    in_multiple_sets = arrays.reduce_rows(
        np.maximum, digest[left_idx] != digest[right_idx], run_bounds
    )
    for indices in (left_idx, right_idx):
        is_shared[indices[np.repeat(in_multiple_sets, np.diff(run_bounds))]] = True

    shared_idx = np.flatnonzero(is_shared)
    pair_hashes = (
        arrays.mix64(shingle[shared_idx].view(np.uint64)).view(np.int64)
        ^ digest[shared_idx]
    )
    order = np.argsort(pair_hashes)
    shared_idx = np.sort(shared_idx[order[arrays.run_offsets(pair_hashes[order])[:-1]]])
    posting_keys = {
        "digest": digest[shared_idx],
        "size": frames.unpack(cells, "size", np.int32)[shared_idx],
    }
    partition_key = posting_keys["digest"].view(np.uint64)
    return pa.table(
        frames.pack_into_buckets(
            partition_key, num_buckets, shingle=shingle[shared_idx], **posting_keys
        )
    )


def _postings_to_sets(cells: pa.Table) -> pa.Table:
    shingle, digest = (
        frames.unpack(cells, name, np.int64) for name in ("shingle", "digest")
    )
    size = frames.unpack(cells, "size", np.int32)
    order = np.argsort(digest + size)
    digest, size = digest[order], size[order]
    set_bounds = arrays.run_offsets(digest, size)
    shingles = arrays.to_list_array(*arrays.unique_per_row(shingle[order], set_bounds))
    return pa.table(
        {
            "digest": digest[set_bounds[:-1]],
            "size": size[set_bounds[:-1]],
            "shingles": shingles,
        }
    )


def _prefix_length(percent: int) -> Column:
    """Return the length of the ``shingles`` prefix that any matching set must overlap."""
    return expr(f"int(size(shingles) + 1 - ({percent}L * size + 99) div 100)")


def _sort_shingles_by_frequency(sets: DataFrame, percent: int) -> DataFrame:
    """Sort each set's shingles by frequency, and add its ``family`` and ``centrality``.

    Each shingle maps to the smallest digest among the sets containing it, and a set's family
    is the mode of those digests. Near duplicates agree on it even if they lack a few shingles.
    """
    postings = sets.select(*_SET_KEY, explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("digest").alias("least")
    )
    return checkpoint_and_release(
        postings.join(checkpoint_and_release(shingle_stats.where("n > 1")), "shingle")
        .repartition(*_SET_KEY)
        .groupBy(*_SET_KEY)
        .agg(
            sort_array(collect_list(struct("n", "shingle")))["shingle"].alias(
                "shingles"
            ),
            mode("least", deterministic=True).alias("family"),
            (F.sum("n") / col("size")).alias("centrality"),
        )
        .where(_prefix_length(percent) > 0)
    )


def _required_part_count(block_sets: int) -> Column:
    num_slots = ceil(F.size("shingles") / _SHINGLES_PER_SLOT)
    return ceil(F.sum(num_slots) / block_sets).alias("parts")


def _assign_parts(sets: DataFrame, replicate: Column) -> DataFrame:
    """Assign each set to a ``part`` by digest, or to all ``parts`` where ``replicate`` is true."""
    all_parts = when(replicate, expr("sequence(0L, parts - 1)"))
    return sets.withColumn(
        "part", explode(all_parts.otherwise(array(pmod("digest", "parts"))))
    )


def _build_leaves(block: pa.Table, label_col: str) -> list[signature_trees.Node]:
    shingles, bounds = arrays.from_list_array(block["shingles"].combine_chunks())
    columns = block["size"].to_pylist(), block[label_col].to_pylist()
    return signature_trees.build_leaves(shingles.to_numpy(), bounds, *columns)


def _link_within_blocks(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Return each set with its home ``block`` and its local component's ``label`` and ``weight``."""

    def label_block(block: pa.Table) -> pa.Table:
        linker = signature_trees.SimilarityLinker(percent)
        leaves = _build_leaves(block, "digest")
        linker.within(
            signature_trees.grow(sorted(leaves, key=lambda leaf: leaf.bitmap))
        )
        hub = block["hub"][0].as_py()
        roots = np.array([linker.root(leaf.label) for leaf in leaves], np.int64)
        return block.append_column(
            "label", [np.where(roots == linker.root(hub), hub, roots)]
        )

    hub = F.max(struct("centrality", "digest"))["digest"].alias("hub")
    families = sets.groupBy("family").agg(
        _required_part_count(block_sets), hub, count("*").alias("n")
    )
    partitioned_df = _assign_parts(
        sets.join(checkpoint_and_release(families), "family"), expr("digest = hub")
    )
    return checkpoint_and_release(
        partitioned_df.repartition(frames.shuffle_partitions(sets), "family", "part")
        .groupBy("family", "part")
        .applyInArrow(
            label_block, partitioned_df.withColumn("label", col("hub")).schema
        )
        .where(col("part") == pmod("digest", "parts"))
        .select(
            *_SET_KEY,
            "shingles",
            "label",
            expr("if(label = hub, n, 0) AS weight"),
            xxhash64("family", "part").alias("block"),
        )
    )


def _find_candidate_blocks(labelled_sets: DataFrame, percent: int) -> DataFrame:
    """For each set, find the blocks that may contain a match in a higher-ranked component."""
    # Positional filter: the largest a match can be if it shares only shingles from this one on.
    max_match_size = expr(f"(kept - pos) * {100 + percent}L div {percent} - size")
    prefixes = labelled_sets.select(
        *_SET_KEY,
        "block",
        struct("weight", "label").alias("rank"),
        F.size("shingles").alias("kept"),
        posexplode(F.slice("shingles", 1, _prefix_length(percent))).alias(
            "pos", "shingle"
        ),
    ).select(*_SET_KEY, "block", "rank", "shingle", max_match_size.alias("reach"))
    rank_ranges = prefixes.groupBy("shingle").agg(
        F.min("rank").alias("low"), F.max("rank").alias("top")
    )
    cross_component_df = checkpoint_and_release(
        prefixes.join(
            checkpoint_and_release(rank_ranges.where("low != top")), "shingle"
        )
    )

    target_blocks = (
        cross_component_df.where("rank > low")
        .groupBy("shingle", "block", col("rank").alias("host_rank"))
        .agg(F.min("size").alias("host_size"), F.max("reach").alias("host_reach"))
    )
    return (
        cross_component_df.where("rank < top")
        .drop("block")
        .join(target_blocks, "shingle")
        .where("rank < host_rank AND size <= host_reach AND host_size <= reach")
        .select(*_SET_KEY, "block")
        .distinct()
    )


def _link_across_blocks(
    labelled_sets: DataFrame, candidate_blocks: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Return edges between labels by matching each block's tree against trees of its probe sets."""

    def find_edges(block: pa.Table) -> pa.Table:
        sides: tuple[list, list] = ([], [])
        for leaf, is_host in zip(
            _build_leaves(block, "label"), block["is_host"].to_pylist()
        ):
            sides[is_host].append(leaf)
        linker = signature_trees.SimilarityLinker(percent)
        sorted_sides = (sorted(side, key=lambda leaf: leaf.bitmap) for side in sides)
        if all(sides):
            linker.between(*map(signature_trees.grow, sorted_sides))
        return pa.table(
            dict(zip("ab", np.array(linker.links, np.int64).reshape(-1, 2).T))
        )

    probe_sets = checkpoint_and_release(
        labelled_sets.drop("block").join(candidate_blocks, _SET_KEY)
    )
    if probe_sets.isEmpty():
        return probe_sets.selectExpr("label AS a", "label AS b").limit(0)
    part_counts = checkpoint_and_release(
        probe_sets.groupBy("block").agg(_required_part_count(block_sets))
    )
    combined_df = labelled_sets.withColumn("is_host", lit(True)).unionByName(
        probe_sets.withColumn("is_host", lit(False))
    )
    partitioned_df = _assign_parts(
        combined_df.join(part_counts, "block"), col("is_host")
    )
    partitioned_df = partitioned_df.repartition(
        frames.shuffle_partitions(labelled_sets), "block", "part"
    )
    return checkpoint_and_release(
        partitioned_df.groupBy("block", "part").applyInArrow(
            find_edges, "a long, b long"
        )
    )
