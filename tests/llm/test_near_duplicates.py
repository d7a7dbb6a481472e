"""Tests for near-duplicate detection and connected components, verified against all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from textscore.llm import rows as row_helpers
from textscore.llm.components import connected_components
from textscore.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from textscore.operators.frames import create_small_df


def shingles(text: str | None, n: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: dict, n: int) -> list[tuple]:
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    ]
    roots = brute_force_components(sets, edges)
    return sorted(
        (doc_id, len(sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sets
    )


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(0)
    original = generate_text(rng, 100)
    chain = [generate_text(rng, 150)]
    long_text = generate_text(rng, 40_000)
    footer = generate_text(rng, 40)
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    unique_words = [f"w{i}" for i in range(101)]
    corpus = [
        *[
            None,
            "",
            " \t",
            " \t",
            "One",
            "one",
            "ÉTÉ",
            "été",
            "a b c",
            "A\x0bB\r\n c",
            "a\xa0b c",
        ],
        *["ha " * 50, "ha " * 9],
        *[" ".join(unique_words[:n]) for n in (101, 81, 64)],
        *[original] * 20,
        *[apply_random_edits(rng, original, rng.randint(1, 9)) for _ in range(120)],
        *[f"{generate_text(rng, rng.randint(1, 60))} {footer}" for _ in range(60)],
        *chain,
        *[long_text, apply_random_edits(rng, long_text, 300), long_text[:100_000]],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


@pytest.mark.parametrize(
    "config",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(shingle_words=2, short_list=8, tile_documents=16),
    ],
    ids=["standard", "crowded"],
)
def test_components_match_brute_force(spark, texts, config):
    docs = with_clashing_columns(
        create_texts_df(
            spark, [*texts.items(), *[*texts.items()][:30], (None, "a b c")]
        )
    )
    assert sorted(
        near_duplicate_components(docs, config).collect()
    ) == brute_force_near_duplicates(texts, config.shingle_words)


def test_empty_input_preserves_columns(spark):
    docs = with_clashing_columns(create_texts_df(spark, []))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and deduped.isEmpty()


def test_finds_components_when_edges_span_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(1000), 200)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:150]),
        (nodes[151], nodes[152]),
    ]
    result = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), links_per_task=50
    )
    expected = [
        (node, root)
        for node, root in brute_force_components(nodes, edges).items()
        if root < node
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_join_keeps_all_rows_when_hot_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "MAX_HOT_KEYS", 1)
    df = spark.range(6000).selectExpr("id", "if(id < 5000, id % 2, id) AS key")
    joined = row_helpers.join_summary(
        df, df.groupBy("key").agg(F.count("*").alias("n_rows")), "key"
    )
    assert sorted(joined.select("id", "n_rows").collect()) == [
        (n, 2500 if n < 5000 else 1) for n in range(6000)
    ]
