"""Tests for the LSH forest similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from prefspark.llm import jaccard_join
from prefspark.llm.bloom import bloom_prefilter
from prefspark.llm.components import connected_components
from prefspark.llm.jaccard_join import JaccardJoin
from prefspark.llm.lsh_forest import JoinSettings, ShingleSets, iter_candidate_pairs
from prefspark.sources.tables import create_local_df
from tests.llm.corpus import documents, replace_random_words, generate_text, sort_rows


def make_corpus():
    """Generate unrelated texts, near-threshold pairs, an edit chain, a near-duplicate cluster and a shared passage."""
    texts = [generate_text(seed, 150) for seed in range(60)]
    texts += [
        replace_random_words(texts[seed], seed, 1 + seed % 6) for seed in range(40)
    ]
    for step in range(12):
        texts.append(replace_random_words(texts[-1], 1000 + step, 2))
    texts += [
        replace_random_words(texts[50], 2000 + seed, 1 + seed % 4)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(99, 80)} {generate_text(3000 + seed, 5 + seed)}"
        for seed in range(40)
    ]
    return texts + [texts[50]] * 100 + [texts[3].upper()]


def find_similar_pairs(texts):
    shingles = [
        set(zip(*(text.lower().split()[shift:] for shift in range(5))))
        for text in texts
    ]
    pairs = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(range(len(texts)), 2)
    }
    return {pair: similarity for pair, similarity in pairs.items() if similarity >= 0.8}


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize("in_small_tiles", [False, True])
def test_clusters_and_links_match_brute_force(
    spark, monkeypatch, request, in_small_tiles
):
    if in_small_tiles:
        request.getfixturevalue("without_broadcasts")
        monkeypatch.setattr(
            jaccard_join, "BLOCK_BYTES", 20 * jaccard_join.MIN_BYTES_PER_SET
        )
    texts = make_corpus()
    join = JaccardJoin(documents(spark, texts))
    pairs = find_similar_pairs(texts)
    ids = range(len(texts))
    cluster_ids = reference_connected_components(ids, pairs)
    canonical_ids = reference_connected_components(
        ids, [pair for pair in pairs if pairs[pair] == 1]
    )
    expected = [
        (
            doc_id,
            cluster_ids[doc_id],
            sum(doc_id in pair for pair in pairs),
            canonical_ids[doc_id],
        )
        for doc_id in ids
    ]
    assert sort_rows(join.classes()) == sort_rows(expected)
    links = [
        (a, b, similarity)
        for (a, b), similarity in pairs.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sort_rows(join.links()) == sort_rows(links)


def test_minhash_collision_rate_approximates_jaccard_similarity():
    shingle_sets = ShingleSets.of(
        pa.array(
            [generate_text(1, 400), replace_random_words(generate_text(1, 400), 1, 20)]
        ),
        5,
    )
    labels = shingle_sets.labels(JoinSettings(n_trees=1000), 8)
    similarity = shingle_sets.similarities(np.array([0]), np.array([1]))[0]
    collisions = labels[..., 0] == labels[..., 1]
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)
    assert collisions[:3].all(axis=0).mean() == pytest.approx(similarity**3, abs=0.04)


def test_prefixes_are_shortened_only_as_far_as_needed():
    assert JoinSettings().depths() == [8, 7, 6, 5]
    assert JoinSettings(target_recall=0.99).depths() == [8]
    labels = np.array([[1, 1, 1, 1], [1, 1, 1, 2], [1, 1, 3, 1], [2, 1, 1, 1]]).T[
        :, None, :
    ]
    pair_mask = np.triu(np.ones((4, 4), dtype=bool), 1)
    assert [
        pairs.T.tolist() for pairs in iter_candidate_pairs(labels, pair_mask, [4, 3, 2])
    ] == [[], [[0, 1]], [[0, 2], [1, 2]]]
    assert (
        len(list(iter_candidate_pairs(labels[..., :2], pair_mask[:2, :2], [4, 3, 2])))
        == 2
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h i", "a b c d e f g h", "p q r s t u v w", "p q r s t u v"]
    assert sort_rows(JaccardJoin(documents(spark, texts)).links()) == [(0, 1, 0.8)]


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).select("node", "root")
    assert sort_rows(actual_df) == sort_rows(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, without_broadcasts
):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 20), "id"
    )
    assert (
        filtered_df.filter("id % 20 = 0").count() == 5000 and filtered_df.count() < 7000
    )


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(odd_docs):
    join, min_id = JaccardJoin(odd_docs), -(2**63)
    assert sort_rows(join.classes().drop("copy_of")) == sort_rows(
        [
            (1, 1, 3),
            (2, 1, 3),
            (3, 1, 3),
            (None, 1, 3),
            (None, None, 0),
            (4, 4, 2),
            (4, 4, 2),
            (6, 4, 2),
            (5, 5, 0),
            (5, 5, 0),
            (7, 7, 0),
            (8, 8, 0),
            (9, 9, 0),
            (min_id, min_id, 1),
            (2**63 - 1, min_id, 1),
        ]
    )
    deduplicated_df = join.survivors()
    assert deduplicated_df.columns == odd_docs.columns
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        zip([1, None, 4, 5, 5, 7, 8, 9, min_id])
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert JaccardJoin(no_docs).classes().isEmpty()
