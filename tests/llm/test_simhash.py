import random
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from aquatally.llm import simhash
from aquatally.llm.queries import near_duplicates, read_table
from aquatally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from aquatally.operators.components import connected_components
from tests.llm.support import make_docs_df, sort_rows, generate_sentence
from tests.support import frame, collect_sorted_rows, get_sample_data_dir


def reference_fingerprint(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_component_labels(labels, fingerprints, max_distance):
    labels, fingerprints = np.array(labels), np.array(
        [fp % 2**64 for fp in fingerprints], np.uint64
    )
    neighbour_masks = [
        np.bitwise_count(fingerprints ^ fp) <= max_distance for fp in fingerprints
    ]
    while (
        labels
        != (min_labels := np.array([labels[mask].min() for mask in neighbour_masks]))
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize("shingle", [1, 4])
def test_fingerprints_match_reference(spark, shingle):
    texts = [
        None,
        "",
        " \n",
        "One",
        "two  WORDS",
        "É é\u00a0x \x1c y",
        "a b c d",
        "a\tb c\r\nd e",
        "a " * 9,
    ]
    texts += [generate_sentence(1, 200_000)]
    result = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", fingerprint(col("text"), shingle)
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(result)] == [
        reference_fingerprint(text, shingle) for text in texts
    ]


@pytest.mark.parametrize(("max_distance", "count"), product(range(9), (2, 3)))
def test_segments_are_disjoint_and_radii_cover_max_distance(max_distance, count):
    segments = simhash.build_segments(max_distance, count)
    bits = [
        bit
        for segment in segments
        for bit in range(segment.shift, segment.shift + segment.width)
    ]
    assert sum(segment.radius + 1 for segment in segments) == max_distance + 1
    assert bits == list(range(64))[: len(bits)]


@pytest.mark.parametrize(("max_distance", "segments"), [(1, 3), (4, 3), (4, 2)])
def test_index_yields_same_components_as_brute_force(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 4)
    rng, fingerprints = random.Random(max_distance), set()
    for cluster_size in [2] * 200 + [150]:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for _ in range(cluster_size)
        }
    signed_fps = sorted(fp - 2**63 for fp in fingerprints)
    edges = link_fingerprints(
        frame(spark, "fingerprint bigint", zip(signed_fps)), max_distance, segments
    )
    component_ids = dict(
        collect_sorted_rows(connected_components(edges, "fingerprint", "other"))
    )
    assert [
        component_ids.get(fp, fp) for fp in signed_fps
    ] == reference_component_labels(signed_fps, signed_fps, max_distance)


def test_dense_cluster_yields_far_fewer_edges_than_matching_pairs(spark):
    fingerprints = spark.range(2**11).toDF("fingerprint")
    assert (
        link_fingerprints(fingerprints, max_distance=4, segments=3).count() < 30 * 2**11
    )


def test_groups_empty_texts_together_and_null_ids_with_their_duplicates(spark):
    text = generate_sentence(1, 80)
    other_text = generate_sentence(2, 80)
    rows = [
        (4, None),
        (3, " "),
        (None, text),
        (9, text.title().replace("É", "é")),
        (9, text),
        (None, other_text),
    ]
    groups = collect_sorted_rows(
        near_duplicate_groups(make_docs_df(spark, rows)), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 9), (3, 3), (4, 3), (9, 9), (9, 9)]


def test_keeps_exactly_one_row_per_group(spark):
    long_text = generate_sentence(1, 5_000)
    duplicate_text = generate_sentence(2, 80)
    unique_text = generate_sentence(3, 80)
    rows = [
        (8, long_text, "a"),
        (2, f"{long_text} More", "b"),
        (None, long_text, "c"),
        (2, unique_text, "d"),
    ]
    rows += [
        (5, duplicate_text, "z"),
        (5, duplicate_text, "y"),
        (5, duplicate_text, "y"),
        (None, "alone", None),
        (None, "alone", None),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, "doc_id bigint, text string, source string", rows).repartition(3)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "source") == [
        (None, None),
        (2, "b"),
        (2, "d"),
        (5, "y"),
    ]


def test_query_matches_brute_force_on_sample_data(spark):
    ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, get_sample_data_dir("sf0.01"), "documents"),
            "doc_id",
            "text",
        ),
        strict=True,
    )
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{fp:016x}" for fp in fingerprints),
        reference_component_labels(ids, fingerprints, 4),
        strict=True,
    )
    assert collect_sorted_rows(
        near_duplicates(spark, get_sample_data_dir("sf0.01"))
    ) == sort_rows(expected)
