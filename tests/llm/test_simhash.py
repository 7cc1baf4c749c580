import random
from collections import Counter
from functools import partial
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import jobs, simhash
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tallyhouse.sources.scratch import scratch_table
from tests.llm.samples import (
    ascii_lower,
    to_multiset,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_executed_plan


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def partition(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(fingerprints, distance):
    return partition(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= distance
        ),
    )


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    cluster_by_fp = brute_force_clusters(fingerprints, 3)
    component_ids = {}
    for doc_id, fp in sorted(
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ):
        component_ids.setdefault(cluster_by_fp[fp], doc_id)
    return Counter(
        (doc_id, fp, component_ids.get(cluster_by_fp[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )


def collect_links(spark, fingerprints, distance, **options):
    df = spark.createDataFrame(
        [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint bigint"
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in build_similarity_edges(df, distance, **options).collect()
    ]


@pytest.fixture
def broadcasts_behind(monkeypatch, settings):
    """Return a function that counts broadcast exchanges in the final and intermediate plans at Spark's default threshold."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plans = []

    def record_plan(func, df):
        plans.append(get_executed_plan(df))
        return func(df)

    for name in ("scratch_table", "connected_components"):
        monkeypatch.setattr(simhash, name, partial(record_plan, getattr(simhash, name)))
    return lambda result: sum(
        plan.count("BroadcastExchange") for plan in [*plans, get_executed_plan(result)]
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_similarity_edges_yield_same_components_as_all_pairs_search(
    spark, scattered, distance
):
    rng = random.Random(distance)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(60):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(8):
            flipped_bits = rng.sample(
                range(64), rng.randint(max(distance - 1, 0), distance + 1)
            )
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints += [
        (rng.randint(4, 7) << 32) + rng.getrandbits(20) for _ in range(200)
    ]
    assert partition(
        fingerprints, collect_links(spark, fingerprints, distance, block_size=20)
    ) == brute_force_clusters(fingerprints, distance)


def test_dense_cluster_produces_few_edges(spark):
    fingerprints = list(range(4096))
    edges = collect_links(spark, fingerprints, 3)
    assert set(partition(fingerprints, edges).values()) == {0}
    assert len(edges) < 10 * len(fingerprints)


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 70_000)
    rows = [
        (5, None),
        (3, ""),
        (None, " \t\n\x0b"),
        (7, "One"),
        (8, "one\u00a0two É"),
        (9, "a B  c\r\nd"),
        (9, "a b c d"),
        (9, "a b c d"),
        (None, "nameless"),
        (11, long_text),
        (10, long_text + " and more"),
        (12, long_text[:9000] + prose(2, 9000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = Counter(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in find_near_duplicate_groups(docs).collect()
    )
    assert actual == expected_groups(rows)
    deduped_rows = drop_near_duplicates(docs).collect()
    input_rows = docs.collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [3, 7, 8, 9, None, 10, 12]
    )
    assert all(row in input_rows for row in deduped_rows)


def test_heavily_skewed_text_forms_a_single_group(spark, scattered):
    docs = spark.range(1, 3001).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert to_multiset(find_near_duplicate_groups(docs), "component_id").most_common(2)[
        0
    ] == ((3,), 1000)


def test_deduplication_does_not_broadcast_index_or_representatives(
    spark, broadcasts_behind
):
    texts = [
        prose(seed, 300) + suffix for seed in range(20) for suffix in ("", " more")
    ]
    deduped = drop_near_duplicates(scratch_table(make_documents(spark, texts)))
    assert to_multiset(deduped, "doc_id") == Counter(
        {
            (component_id,)
            for _, _, component_id in expected_groups(list(enumerate(texts)))
        }
    )
    assert broadcasts_behind(deduped) == 0


def test_grouping_does_not_broadcast_index_or_component_ids(spark, broadcasts_behind):
    texts = [
        prose(seed, 300) + suffix for seed in range(20) for suffix in ("", " more")
    ]
    groups = find_near_duplicate_groups(make_documents(spark, texts))
    actual = Counter(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in groups.collect()
    )
    assert actual == expected_groups(list(enumerate(texts)))
    assert broadcasts_behind(groups) == 0


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, samples):
    data_dir = f"{samples}/sf0.01"
    rows = [
        row[:2]
        for row in collect_by_id(jobs.read_table(spark, data_dir, "documents")).values()
    ]
    expected = Counter(
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in expected_groups(rows).elements()
    )
    assert to_multiset(jobs.near_duplicates(spark, data_dir)) == expected
