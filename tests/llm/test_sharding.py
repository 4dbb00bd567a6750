"""Tests for extendible hash sharding against a reference that splits buckets recursively."""

from collections import defaultdict

import pytest

from playtrail.llm import queries, sharding
from tests.llm.samples import documents, edge_case_rows, sort_rows, values

COLUMNS = ("doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "shard_docs")


def split(
    bucket: list[tuple], limit: int, shard_id: int = 1, depth: int = 0
) -> list[tuple]:
    total_bytes = sum(size for _, size, _ in bucket)
    if total_bytes <= limit or len({hash_value for _, _, hash_value in bucket}) == 1:
        return [
            (doc_id, size, shard_id, depth, total_bytes, len(bucket))
            for doc_id, size, _ in bucket
        ]
    child_buckets = (
        [row for row in bucket if row[2] >> (61 - depth) & 1 == bit] for bit in (0, 1)
    )
    return [
        row
        for bit, child in enumerate(child_buckets)
        for row in split(child, limit, 2 * shard_id + bit, depth + 1)
    ]


@pytest.mark.parametrize("limit", [1400, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    rows = [(n, "é" * (n * 37 % 150)) for n in range(200)] + [
        (500, "x" * 5000),
        *edge_case_rows(600),
    ]
    docs_df = documents(spark, rows)
    hashed_rows = values(
        docs_df.withColumn("bits", sharding.shard_hash()), "doc_id", "text", "bits"
    )
    expected = split(
        [
            (doc_id, len((text or "").encode()), bits)
            for doc_id, text, bits in hashed_rows
        ],
        limit,
    )
    actual = values(sharding.assign_shards(docs_df, limit), *COLUMNS)
    assert actual == sort_rows(expected)
    assert {row[0] for row in actual if row[4] > limit} <= {500}


def test_rows_with_same_id_are_split_across_shards_when_over_limit(spark):
    limit = 700
    rows = (
        [(n, "é" * (n * 37 % 150)) for n in range(100)]
        + [(500, "x" * 5000)] * 2
        + edge_case_rows(600)
    )
    rows += [(7, "a copy " * 9), (None, "no id " * 9)] * 100
    sharded_df = sharding.assign_shards(documents(spark, rows), limit).checkpoint()
    assert values(sharded_df, "doc_id", "text", "_hash") == sort_rows(
        (*row, "x") for row in rows
    )

    actual = values(sharded_df, *COLUMNS)
    sizes_by_prefix = defaultdict(list)
    for _, size, shard_id, depth, _, _ in actual:
        for level in range(depth + 1):
            sizes_by_prefix[shard_id >> level].append(size)
    for _, _, shard_id, _, total_bytes, doc_count in actual:
        assert (total_bytes, doc_count) == (
            sum(sizes_by_prefix[shard_id]),
            len(sizes_by_prefix[shard_id]),
        )
        assert total_bytes <= limit or doc_count == 1
        assert sum(sizes_by_prefix[shard_id >> 1]) > limit


def test_writes_all_documents_with_one_file_per_shard(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(100)]
    written_df = sharding.write_shards(
        documents(spark, rows), str(tmp_path / "shards"), 200
    )
    assert values(written_df, "doc_id", "text") == sort_rows(rows)
    shard_dirs = list((tmp_path / "shards").glob("shard_id=*"))
    assert len(shard_dirs) >= 4 and all(
        len(list(shard_dir.glob("*.parquet"))) == 1 for shard_dir in shard_dirs
    )


def test_empty_input_has_no_shards_and_zero_limit_is_rejected(spark, tmp_path):
    assert sharding.write_shards(
        documents(spark, []), str(tmp_path / "shards")
    ).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)


def test_sample_document_shards_stay_within_size_limit(spark, large_dir):
    docs_df = queries.read_table(spark, large_dir, "documents").withColumn(
        "bits", sharding.shard_hash()
    )
    bucket = [
        (doc_id, len(text.encode()), bits)
        for doc_id, text, bits in values(docs_df, "doc_id", "text", "bits")
    ]
    actual = values(queries.hash_shards(spark, large_dir), *COLUMNS)
    assert actual == sort_rows(split(bucket, sharding.SHARD_BYTES))
    assert (
        len({row[2] for row in actual}) > 1
        and max(row[4] for row in actual) <= sharding.SHARD_BYTES
    )
