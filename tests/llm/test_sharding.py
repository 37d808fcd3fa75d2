from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from skirmish.llm import sharding
from tests.llm.corpora import (
    make_documents_df,
    to_multiset,
    edge_case_documents,
    write_corpus,
)


def split_recursively(items, max_bytes, prefix=""):
    """Assign each (ID, hash bits, size) to a shard by recursively splitting oversized buckets."""
    if sum(size for *_, size in items) <= max_bytes or len(items) == 1:
        return {doc_id: f"b{prefix}" for doc_id, *_ in items}
    shards = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_items = [item for item in items if item[1].startswith(child_prefix)]
        shards |= split_recursively(child_items, max_bytes, child_prefix)
    return shards


def test_splits_only_oversized_buckets_at_any_depth(spark, spread_out, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_BUCKETS", 0)
    docs_df = make_documents_df(
        spark, [(doc_id, "é" * (doc_id % 40)) for doc_id in range(1500)]
    )
    hashed_rows = docs_df.select(
        "doc_id", F.xxhash64("doc_id", "text"), "text"
    ).collect()
    items = [
        (doc_id, f"{doc_hash % 2**64:064b}", len(text.encode()))
        for doc_id, doc_hash, text in hashed_rows
    ]

    shard_by_doc_id = dict(
        sharding.assign_shards(docs_df, 70).select("doc_id", "shard").collect()
    )

    assert shard_by_doc_id == split_recursively(items, 70)
    assert max(map(len, shard_by_doc_id.values())) > 1 + sharding.BITS_PER_PASS


def test_written_shards_preserve_rows_and_respect_size_limit(spark, tmp_path):
    docs_df = make_documents_df(
        spark, edge_case_documents() + [(99, "copy " * 60)] * 25
    )

    written_df = sharding.write_shards(docs_df, f"{tmp_path}/shards", max_bytes=2000)

    assert to_multiset(written_df.drop("shard").collect()) == to_multiset(
        docs_df.drop("shard").collect()
    )
    sizes_by_shard = defaultdict(list)
    for row in written_df.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(sizes) <= 2000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert sorted(
        len(sizes) for name, sizes in sizes_by_shard.items() if "-" in name
    ) == [1, 6, 6, 6, 6]
    partition_dirs = [
        path.parent.name for path in Path(tmp_path, "shards").glob("*/*.parquet")
    ]
    assert sorted(partition_dirs) == sorted(f"shard={name}" for name in sizes_by_shard)


def test_corpus_at_size_limit_fits_in_one_shard(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "12345"), (2, "éé"), (3, None)])

    manifest_df = sharding.shard_manifest(spark, data_dir, max_bytes=9)

    expected = [(1, "b", 0, 5, 9, 3), (2, "b", 0, 4, 9, 3), (3, "b", 0, 0, 9, 3)]
    assert sorted(manifest_df.collect()) == expected


def test_handles_empty_texts_and_empty_corpus(spark, empty_corpus_dir):
    sharded_df = sharding.assign_shards(
        make_documents_df(spark, [(1, ""), (1, ""), (None, None)])
    )

    assert [row.shard for row in sharded_df.collect()] == ["b"] * 3
    assert sharding.shard_manifest(spark, empty_corpus_dir).collect() == []
