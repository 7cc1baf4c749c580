import re
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.__main__ import main
from tallyhouse.sources.scratch import scratch_table
from tests.llm.samples import (
    to_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
)


def run_stages(spark, docs):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, "not read"))
        results.append(docs)
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    long_text = prose(99, 30_000)
    rows = [(n, prose(n, 2000)) for n in range(40)]
    rows += [
        (40, None),
        (41, ""),
        (42, "1234"),
        (43, prose(1, 2000).upper()),
        (44, long_text),
        (45, long_text + " more"),
    ]
    rows += [(2, prose(2, 2000)), (None, prose(50, 2000), None, None)]
    docs = with_conflicting_columns(make_documents(spark, rows))
    *filtered, packed = run_stages(spark, docs)
    assert all(result.columns == docs.columns for result in filtered)

    identified, exact_deduped, near_deduped, mixed = (
        to_multiset(result, "doc_id") for result in filtered
    )
    assert to_multiset(docs, "doc_id") - identified == Counter([(40,), (41,), (42,)])
    assert identified - exact_deduped == Counter([(1,), (2,)])
    assert exact_deduped - near_deduped == Counter([(45,)])
    assert mixed < near_deduped
    assert to_multiset(packed.where("start = 0"), "doc_id") == mixed


def test_all_stages_handle_empty_input(spark):
    assert [
        result.count() for result in run_stages(spark, make_documents(spark, []))
    ] == [0] * 5


def test_pipeline_packs_sample_data_with_high_utilization(spark, samples):
    chunks = corpus_pipeline.run(spark, f"{samples}/sf0.01").drop("ids").collect()
    assert 500 < len({chunk.doc_id for chunk in chunks}) < 900
    assert sum(chunk.length for chunk in chunks) > 0.99 * 4096 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_rerun_executes_only_incomplete_and_stale_stages(
    spark, inbox, output_dir, monkeypatch, capsys
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []
    failing_stages = {"simhash_near_dedup"}

    def stub_stage(name, spark, docs, sf_dir):
        started_stages.append(name)
        return (
            docs.where(F.raise_error(F.col("text")).isNull())
            if name in failing_stages
            else docs
        )

    def rerun_pipeline():
        started_stages.clear()
        corpus_pipeline.main([inbox, output_dir])
        return started_stages

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(stub_stage, name)) for name in stage_names],
    )
    make_documents(spark, ["power cut"]).write.parquet(f"{inbox}/documents.parquet")
    with pytest.raises(Exception, match="power cut"):
        corpus_pipeline.run(spark, inbox, output_dir)
    failing_stages.clear()
    assert rerun_pipeline() == stage_names[2:]
    assert rerun_pipeline() == []
    monkeypatch.setattr(jobs, "RECIPE", replace(jobs.RECIPE, seed=7))
    assert rerun_pipeline() == ["mixing", "packing"]
    make_documents(spark, ["one more"]).write.parquet(
        f"{inbox}/documents.parquet", mode="append"
    )
    assert rerun_pipeline() == stage_names
    assert re.search(r"packing\| +2\|", capsys.readouterr().out)


@pytest.mark.parametrize(
    "job", [jobs.document_licenses, jobs.pseudonymized_documents, jobs.document_quality]
)
def test_text_scans_avoid_python_udfs_and_shuffles(spark, samples, capsys, job):
    job(spark, f"{samples}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("FileScan") == 1 and "struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.url_verdicts])
def test_exact_dedup_and_url_filter_use_only_native_dataframe_api(
    spark, samples, monkeypatch, job
):
    for forbidden_api in ("rdd", "mapInArrow", "mapInPandas", "toArrow", "toPandas"):
        monkeypatch.setattr(
            DataFrame,
            forbidden_api,
            property(lambda _, name=forbidden_api: pytest.fail(f"{name} was used")),
        )
    assert job(spark, f"{samples}/sf0.001").collect()


def test_cli_writes_job_output(spark, samples, output_dir):
    main(["document_quality", f"{samples}/sf0.001", output_dir])
    assert (
        spark.read.parquet(output_dir).count()
        == jobs.read_table(spark, f"{samples}/sf0.001", "documents").count()
    )
