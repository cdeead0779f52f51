"""Test source mixing against a reference budget allocation and the minimum-entropy conditions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from stumpline.llm.entropy_mixing import (
    cyclic_weights,
    lookup_weights,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import edge_case_rows, split_words

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    sources = ["b"] * 9 + ["B", "a", "é", "z", "z", None]
    rows = [(n, "w " * rng.randrange(1, 900), rng.choice(sources)) for n in range(900)]
    rows += [(*row, "odd") for row in edge_case_rows()] + [(8000, None, "wordless")]
    return spark.createDataFrame(rows, SCHEMA).withColumns(
        {"size": lit(""), "tilt": lit("")}
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mix(docs, cyclic_weights([3, 1, 2])).collect()


def allocate_budget(sizes: dict, weights: dict, budget: float) -> dict:
    shares = {
        source: budget * weights[source] / sum(map(weights.get, sizes))
        for source in sizes
    }
    capped = {
        source: 2 * size for source, size in sizes.items() if shares[source] > 2 * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped | allocate_budget(uncapped, weights, budget - sum(capped.values()))
        if capped
        else shares
    )


def test_each_source_meets_its_target_with_exponentially_tilted_rates(plan):
    by_source = defaultdict(list)
    for row in plan:
        assert row.size == len(split_words(row.text)) and row.tilt == ""
        assert (
            row.copies in {math.floor(row.rate), math.ceil(row.rate)}
            and row.copies <= 2
        )
        by_source[row.source].append(row)
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in by_source[source]) for source in sorted_sources
    }
    targets = allocate_budget(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )

    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert rows[0].target == pytest.approx(targets[source])
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            targets[source], abs=0.1
        )
        sampled_size = sum(row.size * row.copies for row in rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in rows) / 2 + 0.1
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if row.size and 0 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_is_deterministic_after_repartitioning(docs, plan):
    mixed_df = mix_sources(docs.repartition(5), cyclic_weights([3, 1, 2]))
    assert mixed_df.columns == docs.columns
    expected = Counter((*row[:3], "", "") for row in plan for _ in range(row.copies))
    assert Counter(map(tuple, mixed_df.collect())) == expected


def test_drops_unlisted_source_and_downsamples_large_source(spark):
    rows = [(n, "w " * 10, "listed" if n % 2 else "other") for n in range(400)]
    weights = lookup_weights(
        spark.createDataFrame([("listed", 1.0)], ["source", "weight"])
    )
    mixed_df = mix_sources(spark.createDataFrame(rows, SCHEMA), weights, scale=0.1)
    assert Counter(row.source for row in mixed_df.collect()) == {"listed": 40}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA), cyclic_weights([1])).count() == 0
