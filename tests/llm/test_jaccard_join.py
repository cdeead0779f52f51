"""Test the Jaccard join against a brute-force pairwise comparison in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stumpline.llm import arrays, signature_trees
from stumpline.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words


def components(sets: list[set], percent: int) -> list[set[int]]:
    groups = [{i} for i in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    return groups


def expected(rows: list, width: int, percent: int) -> Counter:
    def shingles(words: list[str]) -> set:
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    sets = [shingles(split_words(text, lower=True)) for _, text in rows]
    result = Counter()
    for (doc_id, _), doc_shingles, group in zip(rows, sets, components(sets, percent)):
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        result[doc_id, len(doc_shingles), min_doc_id, len(group)] += 1
    return result


def corpus_with_near_duplicates() -> list:
    rng = random.Random(2)
    chain_words = random_text(1, 900).split()
    # Adjacent texts barely meet the similarity threshold; the first and last do not overlap.
    texts = [" ".join(chain_words[start : start + 144]) for start in range(0, 700, 20)]
    for _ in range(60):
        edited = random_text(2, 200).split()
        for _ in range(rng.randrange(9)):
            edited[rng.randrange(200)] = f"edit{rng.random()}"
        texts.append(" ".join(edited))
    texts += [
        f"{random_text(3, 80)} {random_text(seed, rng.randrange(5, 40))}"
        for seed in range(10, 50)
    ]
    texts += [
        "Short  Text",
        "short\ntext",
        "short",
        "É",
        "é",
        random_text(4, 50),
        random_text(4, 50).upper(),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "width, percent, block_sets", [(5, 75, 512), (5, 75, 4), (2, 50, 8)]
)
def test_groups_are_exact_for_any_block_size(spark, width, percent, block_sets):
    rows = corpus_with_near_duplicates()
    docs = documents(spark, rows, "digest", "size", "component_id")
    actual = near_duplicate_groups(docs, width, percent, block_sets).collect()
    assert Counter(map(tuple, actual)) == expected(rows, width, percent)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 100)
    rows = [(5, text), (3, f"{text} more"), (3, f"{text} more"), (None, text)]
    rows += [(None, "alone"), (7, ""), (8, ""), (9, None)]
    docs = documents(spark, rows, "keeper", "stowed", "text_key")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[1], *rows[4:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 100),
)
def test_tree_traversal_matches_brute_force_components(sets, percent):
    sizes = [len(token_set) for token_set in sets]
    tokens = np.array([token for token_set in sets for token in token_set])
    leaves = signature_trees.build_leaves(
        tokens, arrays.offsets_from_sizes(sizes), sizes, range(len(sets))
    )
    linker = signature_trees.SimilarityLinker(percent)
    linker.within(signature_trees.grow(leaves))
    roots = [linker.root(i) for i in range(len(sets))]
    actual = [{i for i, other in enumerate(roots) if other == root} for root in roots]
    assert actual == components(sets, percent)
    assert len(linker.links) == len(sets) - len(set(roots))
