from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.mixing import MixtureConfig, mix_sources, compute_token_budgets
from tests.llm.samples import to_multiset, make_documents, with_conflicting_columns

AVAILABLE_BY_LANG_SOURCE = {
    ("en", "blog"): 10,
    ("en", "forum"): 1000,
    ("de", "forum"): 150,
    ("en", "novels"): 5000,
}
DOMAIN_RECIPE = MixtureConfig(domain_of_source={"novels": "books"})


@pytest.mark.parametrize(
    "changes, budgets",
    [
        ({"budget_tokens": 80}, [10, 10, 20, 40]),
        ({"budget_tokens": 400}, [10, 90, 100, 200]),
        ({"budget_tokens": 1000}, [10, 340, 150, 500]),
        ({"budget_tokens": 4000}, [10, 1000, 150, 2840]),
        ({"budget_share": 9, "max_epochs": 2}, [20, 2000, 300, 10_000]),
        (
            {
                "budget_tokens": 400,
                "domain_weights": {"web": 3},
                "language_weights": {"de": 0},
            },
            [10, 290, 0, 100],
        ),
    ],
    ids=[
        "ample",
        "source short",
        "language short",
        "domain short",
        "all short",
        "weighted",
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, changes, budgets
):
    docs = make_documents(
        spark,
        [
            (0, "w " * available_tokens, *leaf)
            for leaf, available_tokens in AVAILABLE_BY_LANG_SOURCE.items()
        ],
    )
    actual = {
        (row.lang, row.source): row.budget
        for row in compute_token_budgets(
            docs, replace(DOMAIN_RECIPE, **changes)
        ).collect()
    }
    assert actual == dict(zip(AVAILABLE_BY_LANG_SOURCE, budgets))


def collect_reads(docs, config):
    reads_by_source = defaultdict(list)
    for record in mix_sources(docs, config).orderBy("epoch", "turn").collect():
        reads_by_source[record.row.source].append(
            (record.epoch, record.row.doc_id, record.n_tokens)
        )
    return reads_by_source


def test_each_leaf_samples_shortest_prefix_that_meets_its_budget(spark, scattered):
    sources = ["mid", None] * 180 + ["hot"] * 2640
    docs = make_documents(
        spark, [(n, "w " * (n % 17), "en", source) for n, source in enumerate(sources)]
    )
    config = MixtureConfig(budget_tokens=10_000, max_epochs=3, seed=1)
    uncapped = collect_reads(docs, replace(config, budget_tokens=10**9))
    sampled = collect_reads(docs, config)
    for source, reads in sampled.items():
        token_counts = [n_tokens for _, _, n_tokens in reads]
        assert reads == uncapped[source][: len(reads)]
        assert sum(token_counts[:-1]) < 3333 <= sum(token_counts)
    first_epoch, second_epoch = (
        [doc_id for read_epoch, doc_id, _ in sampled["mid"] if read_epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert len(sampled) == 3 and collect_reads(
        docs.repartition(7), config
    ) == sampled != collect_reads(docs, replace(config, seed=2))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, None, None, None),
        (2, "w " * 10**5),
        (3, "", "xx"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    mixed = mix_sources(docs, MixtureConfig()).select("row.*")
    assert mixed.columns == docs.columns and to_multiset(mixed, "doc_id") == {
        (1,): 2,
        (None,): 1,
        (2,): 1,
    }
    assert mix_sources(make_documents(spark, []), MixtureConfig()).collect() == []
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(source_weights={"web": -1})


def test_job_token_shares_match_domain_weights(spark, samples):
    tokens_by_domain = dict(
        jobs.source_mixture(spark, f"{samples}/sf0.1")
        .groupBy("domain")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    shares = {
        domain: n_tokens / sum(tokens_by_domain.values())
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, "news": 0.25}, abs=0.01)
