import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from skirmish.llm import near_duplicates
from skirmish.sources.storage import ensure_checkpoint_dir
from tests.llm.corpora import (
    make_documents_df,
    ascii_words,
    to_multiset,
    edge_case_documents,
    generate_words,
    text_of,
)
from tests.tables import read_table


def brute_force_near_duplicates(rows, threshold=0.8):
    """Return each row's ID, cluster ID and match counts using all-pairs Jaccard similarity."""
    shingles = []
    for _, text in rows:
        words = ascii_words(text)
        shingles.append(
            {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))}
        )
    neighbors = [set() for _ in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            neighbors[a].add(b)
            neighbors[b].add(a)
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return to_multiset(
        (
            doc_id,
            min((rows[k][0] for k in members if rows[k][0] is not None), default=None),
            len(matches),
            len({rows[k][1] or "" for k in matches} - {text or ""}),
        )
        for (doc_id, text), matches, members in zip(rows, neighbors, clusters)
    )


def dense_duplicate_corpus():
    """Build a dense near-duplicate cluster, a long chain and non-duplicates sharing a passage."""
    rng, texts = random.Random(0), []
    for _ in range(70):
        words = generate_words(1, 120)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"edit{rng.random()}"
        texts.append(text_of(words))
    texts += [
        text_of(generate_words(2, 600)[start : start + 100])
        for start in range(0, 400, 8)
    ]
    texts += [
        text_of(generate_words(3, 80), generate_words(100 + i, 40)) for i in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_and_counts_match_brute_force(spark, corpus_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(corpus_dir, "documents")]

    clusters_df = near_duplicates.near_duplicate_classes(spark, corpus_dir)

    assert to_multiset(clusters_df.collect()) == brute_force_near_duplicates(rows)


def test_finds_all_matches_with_skewed_buckets_and_split_groups(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", 0)
    # Sharing 40 and 39 of the first text's 50 shingles puts the others at and just below 0.8.
    words = generate_words(4, 54)
    boundary_rows = [
        (1000, text_of(words)),
        (1001, text_of(words[:44])),
        (1002, text_of(words[11:])),
    ]
    rows = dense_duplicate_corpus() + boundary_rows

    clusters = near_duplicates.jaccard_join(
        make_documents_df(spark, rows), small_bucket=8, block_texts=16
    ).collect()

    assert to_multiset(clusters) == brute_force_near_duplicates(rows)
    assert sorted(clusters)[-3:] == [
        (1000, 1000, 1, 1),
        (1001, 1000, 1, 1),
        (1002, 1002, 0, 0),
    ]


def replace_words(words, positions, suffix):
    return text_of(
        [f"edit{suffix}" if k in positions else word for k, word in enumerate(words)]
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def fail_on_tile_comparison(batches, **_):
        if any(len(batch) for batch in batches):
            raise AssertionError("A tile was compared")
        yield from ()

    monkeypatch.setattr(near_duplicates, "_compare_tiles", fail_on_tile_comparison)
    words = generate_words(7, 150)
    rows = [
        (doc_id, replace_words(words, {doc_id % 150}, doc_id % 3000))
        for doc_id in range(4000)
    ]

    clusters = near_duplicates.jaccard_join(make_documents_df(spark, rows)).collect()

    assert sorted(clusters) == [(doc_id, 0, 3999, 2999) for doc_id in range(4000)]


def test_handles_texts_at_and_beyond_cluster_core_boundary(spark):
    # An interior edit replaces 5 of 90 shingles, so two texts with one edit each score exactly 0.8.
    rng = random.Random(2)
    words = generate_words(8, 94)
    edits = [{rng.randrange(6, 88)} for _ in range(80)]
    edits += [{0, rng.randrange(6, 88)} for _ in range(30)]
    edits += [set(rng.sample(range(94), 3)) for _ in range(20)] + [set(), {0}, {93}]
    texts = [replace_words(words, positions, i) for i, positions in enumerate(edits)]
    rows = list(enumerate(texts + texts[::9]))

    clusters = near_duplicates.jaccard_join(
        make_documents_df(spark, rows), block_texts=16
    ).collect()

    assert to_multiset(clusters) == brute_force_near_duplicates(rows)


def templated_pages(n_pages, n_unique_words=30):
    """Build pages from a 170-word template, adding a one-word variant of every tenth page."""
    template, rows = generate_words(9, 170), []
    for doc_id in range(n_pages):
        words = (
            template[:100]
            + generate_words(1000 + doc_id, n_unique_words)
            + template[100:]
        )
        rows.append((doc_id, text_of(words)))
        if doc_id % 10 == 0:
            rows.append(
                (n_pages + doc_id, replace_words(words, {doc_id // 10 % 200}, doc_id))
            )
    return rows


def test_templated_pages_skip_pairwise_comparison(spark, monkeypatch):
    original_tiles = near_duplicates._tiles
    tile_row_counts = []

    def tiles_spy(assignments, docs):
        tile_row_counts.append(original_tiles(assignments, docs).count())
        return original_tiles(assignments, docs)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    rows = templated_pages(4000)

    clusters = near_duplicates.jaccard_join(make_documents_df(spark, rows)).collect()

    assert to_multiset(clusters) == to_multiset(
        (k, k % 4000, int(k % 10 == 0), int(k % 10 == 0)) for k, _ in rows
    )
    assert tile_row_counts[0] < len(rows) / 2


@pytest.mark.parametrize("tiled_parts", [1, 100])
def test_finds_all_matches_in_mixed_similarity_cluster(spark, monkeypatch, tiled_parts):
    monkeypatch.setattr(near_duplicates, "MAX_TILED_PARTS", tiled_parts)
    # Page bodies vary in length, and some pages share a section or half of their body.
    rng = random.Random(3)
    template = generate_words(9, 170)
    texts = []
    for i in range(260):
        body = generate_words(2000 + i // 2, rng.randrange(30)) + generate_words(
            3000 + i, rng.randrange(25)
        )
        section = generate_words(i % 3, 12) if i % 2 else []
        texts.append(replace_words(template + section + body, {rng.randrange(600)}, i))
    rows = list(enumerate([*texts, text_of(template), *texts[::50]]))

    clusters = near_duplicates.jaccard_join(
        make_documents_df(spark, rows), small_bucket=8, block_texts=64
    ).collect()

    assert to_multiset(clusters) == brute_force_near_duplicates(rows)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    near_duplicate_text = text_of(generate_words(5, 60), ["more"])
    docs_df = make_documents_df(
        spark, [*edge_case_documents(), (77, near_duplicate_text)]
    )

    deduplicated_rows = near_duplicates.drop_near_duplicates(docs_df).collect()

    assert sorted(row.doc_id for row in deduplicated_rows) == [
        -8,
        1,
        4,
        5,
        7,
        7,
        9,
        10,
        77,
        2**62,
    ]
    assert to_multiset(deduplicated_rows) <= to_multiset(docs_df.collect())


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert (
        near_duplicates.near_duplicate_classes(spark, empty_corpus_dir).collect() == []
    )


def test_connected_components_of_shuffled_chains(spark):
    ensure_checkpoint_dir(spark)
    nodes = random.Random(1).sample(range(60), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [
        sorted(pair, reverse=True) for chain in chains for pair in zip(chain, chain[1:])
    ]

    components_df = near_duplicates.connected_components(
        spark.createDataFrame(edges, ["text_id", "root"])
    )

    members_df = components_df.groupBy("root").agg(
        F.sort_array(F.collect_list("text_id"))
    )
    assert dict(members_df.collect()) == {
        min(chain): sorted(chain)[1:] for chain in chains
    }


def test_higher_recall_requires_more_runs():
    assert near_duplicates.plan_runs(0.8, 0.9) < near_duplicates.plan_runs(0.8, 0.999)
    assert near_duplicates.plan_runs(1.0, 0.999)[1] == 1
    with pytest.raises(ValueError, match="recall"):
        near_duplicates.plan_runs(0.8, 1.0)
