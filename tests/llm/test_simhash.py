"""SimHash fingerprints and near-duplicate groups match a brute-force pairwise reference."""

import re
from random import Random

import numpy as np
import pytest
import xxhash

from cohortwise.errors import InvalidInputError
from cohortwise.llm import queries, simhash
from cohortwise.llm.components import LINK_SCHEMA, connected_components
from cohortwise.llm.hamming_trie import link_close_fingerprints
from cohortwise.operators.frames import create_small_dataframe
from cohortwise.session import scoped_settings
from tests.llm.corpus import documents, prose, read_rows

SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Map each node in ``{node: fingerprint}`` to its component ID by pairwise Hamming distance."""
    nodes = np.array(sorted(fingerprints), np.int64)
    bits = np.array([fingerprints[node] % 2**64 for node in nodes], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = nodes
    while (labels != (min_labels := [labels[row].min() for row in adjacency])).any():
        labels = np.array(min_labels)
    return dict(zip(nodes.tolist(), labels.tolist(), strict=True))


def test_query_matches_brute_force(spark, corpus):
    docs = read_rows(corpus, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    groups = reference_connected_components(fingerprints, 3)
    expected = [
        (doc, f"{fingerprints[doc]:016x}", groups[doc]) for doc in sorted(fingerprints)
    ]
    assert (
        sorted(row[:3] for row in queries.near_duplicates(spark, corpus).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "max_leaves"), [(0, 9), (1, 9_999), (3, 150), (6, 9_999)]
)
def test_trie_join_components_match_brute_force(spark, max_distance, max_leaves):
    rng, values = Random(max_distance), {0, 1, 2**63, 2**64 - 1}
    for _ in range(300):
        value = rng.getrandbits(64)
        for n_flips in (
            max_distance,
            max_distance + 1,
            rng.randint(0, max_distance),
            0,
        ):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), n_flips))
    # Add skew: these fingerprints share a prefix, filling one subtrie to twice its capacity.
    values |= {0xABCDEF12 << 32 | rng.getrandbits(18) << 14 for _ in range(300)}
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = create_small_dataframe(
        spark, zip(signed_to_unsigned), "fingerprint long"
    )
    with scoped_settings(spark, SMALL_BATCHES):
        links = link_close_fingerprints(
            fingerprints_df, max_distance, max_leaves
        ).collect()
    actual = dict(
        connected_components(
            create_small_dataframe(spark, links, LINK_SCHEMA)
        ).collect()
    )
    expected = reference_connected_components(signed_to_unsigned, max_distance)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_components_of_chain_and_star_graphs_spanning_batches(spark):
    chain = Random(5).sample(range(400), 400)
    links = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    links += [(2_000, leaf) for leaf in range(1_000, 1_300)] * 2
    with scoped_settings(spark, SMALL_BATCHES):
        actual = connected_components(
            create_small_dataframe(spark, links, LINK_SCHEMA)
        ).collect()
    star_component = [(node, 1_000) for node in [*range(1_001, 1_300), 2_000]]
    assert sorted(actual) == [(node, 0) for node in range(1, 400)] + star_component


def test_keeps_first_of_exact_and_near_duplicates(spark):
    text = prose("original", 3_000)
    texts = [
        prose("other"),
        text,
        text.upper().replace(" ", "\n"),
        f"{text} ka",
        prose("third"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 4]


def test_handles_null_and_duplicate_ids(unruly):
    groups_df = simhash.near_duplicate_groups(unruly).select("doc_id", "component_id")
    rows_with_ids = [(1, 1), (1, 1), (2, 2), (2, 2), (3, 3), (4, 4)]
    assert groups_df.sort(*groups_df.columns).collect() == [
        (None, None),
        (None, 3),
        *rows_with_ids,
    ]
    deduplicated_df = simhash.drop_near_duplicates(unruly)
    assert deduplicated_df.columns == unruly.columns
    ids = deduplicated_df.select("doc_id").sort("doc_id").collect()
    assert [row.doc_id for row in ids] == [None, 1, 2, 2, 3, 4]


def test_rejects_invalid_settings(unruly):
    with pytest.raises(InvalidInputError):
        simhash.SimHash(shingle_words=0)
    with pytest.raises(InvalidInputError):
        link_close_fingerprints(unruly, 64)
