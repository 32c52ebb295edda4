"""Shards are balanced, follow the hash ring, and move few rows when the ring or data changes."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm import queries
from cohortwise.llm.sharding import HashRing, assign_shards, write_shards
from cohortwise.session import scoped_settings
from tests.llm.corpus import read_rows


def shards(spark, ring, n_rows=20_000, partitions=3):
    docs_df = spark.range(n_rows, numPartitions=partitions).toDF("doc_id")
    return (
        assign_shards(docs_df, ring)
        .withColumn("at", F.xxhash64("doc_id"))
        .sort("doc_id")
        .collect()
    )


def assert_contiguous_and_balanced(rows, n_shards):
    slots_by_shard = defaultdict(list, {shard: [] for shard in range(n_shards)})
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots) for slots in slots_by_shard.values()]
    assert len(sizes) == n_shards
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reassigned_fraction(before, after):
    return np.mean(
        [old.shard != new.shard for old, new in zip(before, after, strict=False)]
    )


def test_query_assigns_every_document_to_a_shard(spark, corpus):
    actual = queries.shard_assignments(spark, corpus).collect()
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_rows(corpus, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert_contiguous_and_balanced(actual, queries.N_SHARDS)


@pytest.mark.parametrize("ring", [HashRing(7, 3), HashRing(7, 3, slack=0.1)])
def test_clockwise_probing_skips_only_full_shards(spark, ring):
    rows = shards(spark, ring, 3_001)
    (points, owners), loads = ring.points(), Counter(row.shard for row in rows)
    capacities = ring.capacities(len(rows))
    skipped_shards = set()
    for row in rows:
        probe_order = np.roll(owners, -np.searchsorted(points, row.at)).tolist()
        skipped_shards.update(probe_order[: probe_order.index(row.shard)])
    assert skipped_shards
    assert all(loads[shard] == capacities[shard] for shard in skipped_shards)
    assert all(loads[shard] <= capacities[shard] for shard in loads)


def test_resharding_reassigns_few_rows(spark):
    before = shards(spark, HashRing(8))
    assert shards(spark, HashRing(8), partitions=7) == before
    assert reassigned_fraction(before, shards(spark, HashRing(9))) < 1.6 / 9
    assert reassigned_fraction(before, shards(spark, HashRing(8), 21_000)) < 0.03


def test_null_and_duplicate_keys_get_distinct_slots(unruly):
    actual = assign_shards(unruly, HashRing(3)).drop("text").collect()
    assert [(row.position, row.tie) for row in actual] == [
        ("my position", "my tie")
    ] * 8
    assert_contiguous_and_balanced(actual, 3)


def test_range_partitioning_skewed_key_preserves_assignments(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    docs_df = spark.range(9_000).select(
        skewed_key.alias("doc_id"), (F.col("id") % 4).alias("piece")
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        split_df = assign_shards(docs_df, HashRing(8), max_cell_rows=100)
    actual = sorted(split_df.collect())
    assert split_df.inputFiles()
    assert actual == sorted(assign_shards(docs_df, HashRing(8)).collect())
    assert_contiguous_and_balanced(actual, 8)


def test_splitting_oversized_cells_preserves_edge_case_rows_and_columns(unruly):
    split_df, unsplit_df = (
        assign_shards(unruly, HashRing(3), max_cell_rows=limit) for limit in (1, 8)
    )
    assert Counter(split_df.drop("text").collect()) == Counter(
        unsplit_df.drop("text").collect()
    )


def test_writes_shards_in_slot_order(spark, tmp_path):
    docs_df = spark.range(100).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    write_shards(docs_df, HashRing(4), str(tmp_path / "shards"))
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        rows = [
            row for file in files for row in spark.read.parquet(str(file)).collect()
        ]
        assert [(row.slot, row.text) for row in rows] == [
            (slot, "same") for slot in range(25)
        ]


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(InvalidInputError):
        HashRing(0)
