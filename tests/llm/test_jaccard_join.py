"""Test the grouped prefix-filter join against a brute-force all-pairs comparison."""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from plaudit.llm import jobs
from plaudit.llm.components import connected_components
from plaudit.llm.jaccard_join import JoinSettings, PrefixIndex, drop_near_duplicates
from plaudit.llm.shingles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    random_text,
)
from tests.support import assert_same_rows, make_dataframe, to_tuples


def shingles(text, width):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def roots_of(edges):
    components = {}
    for edge in edges:
        component = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(component, component)
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_join(rows, settings):
    """Return (doc_id, n_shingles, component_id) rows and the edges between the minimum IDs of distinct shingle sets."""
    doc_shingles = [(row[0], shingles(row[1], settings.width)) for row in rows]
    ids_by_set = defaultdict(list)
    for doc_id, shingle_set in doc_shingles:
        ids_by_set[shingle_set].append(doc_id)
    edges = []
    for left, right in itertools.combinations(filter(None, ids_by_set), 2):
        overlap = len(left & right)
        if overlap and (
            similarity := Fraction(overlap, len(left) + len(right) - overlap)
        ) >= Fraction(str(settings.threshold)):
            edges.append(
                (
                    *sorted([min(ids_by_set[left]), min(ids_by_set[right])]),
                    float(similarity),
                )
            )
    roots = roots_of(edge[:2] for edge in edges)
    min_ids = [
        min(ids_by_set[shingle_set]) if shingle_set else doc_id
        for doc_id, shingle_set in doc_shingles
    ]
    return [
        (doc_id, len(shingle_set), roots.get(min_id, min_id))
        for (doc_id, shingle_set), min_id in zip(doc_shingles, min_ids)
    ], edges


@pytest.fixture(scope="module")
def tangled():
    """Documents of varied similarity: sliding windows, edited variants, duplicates, shared passages, tiny vocabulary."""
    rng, texts = random.Random(0), []
    source_words = random_text(1, 400).split()
    texts += [" ".join(source_words[start : start + 60]) for start in range(0, 300, 3)]
    for cluster_id in range(4):
        base_words = random_text(cluster_id + 10, 80).split()
        for _ in range(40):
            edits = {
                rng.randrange(80): rng.choice("xyz") for _ in range(rng.randint(1, 3))
            }
            texts.append(
                " ".join(
                    edits.get(position, word)
                    for position, word in enumerate(base_words)
                )
            )
    texts += [
        f"{random_text(20, 50)} {random_text(100 + i, i % 12)}" for i in range(60)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 30))) for _ in range(60)]
    texts += [texts[0]] * 190 + [None, "", " "]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_and_edges_match_brute_force(spark, tangled):
    settings = JoinSettings(width=4, threshold=0.85)
    index, (components, edges) = PrefixIndex.of(
        documents(spark, tangled), settings
    ), brute_force_jaccard_join(tangled, settings)
    assert index.groups.count() < index.members.count()
    assert_same_rows(index.components().drop("kept", "text_hash"), components)
    assert_same_rows(index.pairs(), edges)
    assert_same_rows(
        index.membership(),
        brute_force_jaccard_join(tangled, JoinSettings(width=4, threshold=1))[0],
    )


def test_hot_shingles_long_posting_lists_and_hash_collisions_do_not_affect_results(
    spark, tangled, no_broadcasts, monkeypatch
):
    original_keys = ShingleSets.keys
    monkeypatch.setattr(
        ShingleSets,
        "keys",
        lambda shingle_sets: original_keys(shingle_sets) & [255, -1],
    )
    settings = JoinSettings(
        shingles_per_bucket=3000, hot_documents=50, groups_per_tile=8
    )
    actual = PrefixIndex.of(documents(spark, tangled), settings).components()
    assert_same_rows(
        actual.drop("kept", "text_hash"), brute_force_jaccard_join(tangled, settings)[0]
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each verification call."""
    counts = []
    original_verified = PrefixIndex._verified
    monkeypatch.setattr(
        PrefixIndex,
        "_verified",
        lambda *args: counts.append(args[1].count()) or original_verified(*args),
    )
    return counts


def make_near_duplicates(count, words, edits):
    rng = random.Random(0)
    base_words = random_text(0, words).split()
    for doc_id in range(count):
        edit_positions = rng.sample(range(words), edits)
        yield doc_id, " ".join(
            f"edit{doc_id}" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )


def test_large_cluster_avoids_all_pairs_comparison(spark, compared):
    actual = PrefixIndex.of(
        documents(spark, make_near_duplicates(1500, words=200, edits=1))
    ).components()
    assert to_tuples(actual.groupBy("component_id").count()) == [(0, 1500)]
    assert sum(compared) < 20 * 1500


def test_cluster_mostly_just_below_threshold_avoids_all_pairs_comparison(
    spark, compared
):
    rows = list(make_near_duplicates(800, words=120, edits=2))
    settings = JoinSettings(width=4, threshold=0.85)
    actual = PrefixIndex.of(documents(spark, rows), settings).components()
    assert_same_rows(
        actual.drop("kept", "text_hash"), brute_force_jaccard_join(rows, settings)[0]
    )
    assert sum(compared) < 20 * 800


def test_keeps_one_row_per_component_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if row[0] != 6 and row[:2] != (None, random_text(11, 70))
    }
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df, [(*row, *odd_docs.columns[4:]) for row in expected]
    )


def test_empty_input(no_docs):
    assert PrefixIndex.of(no_docs).components().isEmpty()


def test_job_matches_brute_force_on_full_table(spark, data_dir, stored_documents):
    expected, edges = brute_force_jaccard_join(
        [(row["doc_id"], row["text"]) for row in stored_documents],
        JoinSettings(4, 0.85),
    )
    assert edges
    assert_same_rows(
        jobs.near_duplicate_components(spark, data_dir).drop("kept"), expected
    )


def test_connected_components_across_many_partitions(spark):
    nodes = random.Random(0).sample(range(10_000), 700)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], node) for node in nodes[201:500]),
    ]
    edges += zip(nodes[500:600], nodes[600:])
    actual = connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges), links_per_task=100
    )
    assert_same_rows(
        actual, [(node, root) for node, root in roots_of(edges).items() if node != root]
    )
