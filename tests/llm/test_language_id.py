import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs, language_id, ppm
from tallyhouse.llm.language_id import (
    fit_language_model,
    filter_identified_languages,
    predict_language,
)
from tests.llm.samples import (
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)

ALPHABETS = {"aa": "etaoinshr", "bb": "enüäschtz", "cc": "éèaioulqm"}


def build_ppm_tree(data, order):
    return ppm.build_context_tree(
        *np.unique(
            ppm.extract_ngrams(np.frombuffer(data, np.uint8), order), return_counts=True
        ),
        order,
    )


def reference_code_length(data, order, context, byte):
    """Compute the code length in bits directly from the definition of PPM method C with exclusion."""
    escape_prob, excluded = 1.0, set()
    for length in range(order, -1, -1):
        next_bytes = (
            data[i]
            for i in range(order, len(data))
            if data[i - length : i] == context[order - length :]
        )
        counts = Counter(symbol for symbol in next_bytes if symbol not in excluded)
        if byte in counts:
            return -math.log2(
                escape_prob * counts[byte] / (counts.total() + len(counts))
            )
        if counts:
            escape_prob *= len(counts) / (counts.total() + len(counts))
        excluded |= set(counts)
    return -math.log2(escape_prob / (256 - len(excluded)))


@pytest.mark.parametrize("context", [b"abr", b"bra", b"zra", b"zza", b"zzz", b"cad"])
def test_code_lengths_match_reference_and_form_a_distribution(context):
    data = b"...abracadabra, abrupt cobra"
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    lengths = ppm.compute_code_lengths(build_ppm_tree(data, 3), ngrams)
    assert lengths == pytest.approx(
        [reference_code_length(data, 3, context, byte) for byte in range(256)]
    )
    assert np.exp2(-lengths).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3])
def test_encoded_size_is_independent_of_block_size(monkeypatch, order):
    texts = ["", "One, TWO;  three ", " 12", "", "Ünï", prose(1, 40)]
    tree = build_ppm_tree(prose(2, 200).encode(), order)
    expected = []
    for text in texts:
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()}".encode())
        ngrams = ppm.extract_ngrams(
            np.frombuffer(b"\xff" * (order - 1) + normalized, np.uint8), order
        )
        expected.append(ppm.compute_code_lengths(tree, ngrams).sum())
    for block_bytes in (2, 7, 10_000):
        monkeypatch.setattr(language_id, "_BLOCK_BYTES", block_bytes)
        assert language_id._compute_encoded_sizes(pa.array(texts), [tree], order)[0][
            :, 0
        ] == pytest.approx(expected)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    return fit_language_model(
        make_documents(
            spark,
            [*rows, (None, "unlabelled", None), (0, None, "dd"), (0, "123", "ee")],
        )
    )


def collect_predictions(docs, model):
    return collect_by_id(
        docs.select("doc_id", predict_language(model).alias("found")).select(
            "doc_id", "found.*"
        )
    )


def test_handles_edge_case_texts(spark, model):
    long_mixed_text = prose(50, 300, ALPHABETS["aa"]) + prose(
        51, 400_000, ALPHABETS["cc"]
    )
    texts = [
        None,
        "",
        "12 ... ☃",
        prose(52, 20, ALPHABETS["bb"]).upper(),
        long_mixed_text,
    ]
    predictions = collect_predictions(make_documents(spark, texts), model)
    assert model.languages == ("aa", "bb", "cc")
    assert [predictions[n].lang_pred for n in range(5)] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
    ]
    assert [round(predictions[n].score, 3) for n in range(5)] == [0, 0, 0, 1, 1]


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = make_documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert collect_predictions(docs, fit_language_model(docs))[1][1:3] == ("mm", 0.5)


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    known_lang_row = (1, prose(60, 30), None)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                known_lang_row,
                known_lang_row,
                (2, None),
                (3, "4 5 6"),
                (4, "это другой язык"),
            ],
        )
    )
    assert (
        filter_identified_languages(docs, model).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "words", None), (2, "!", None)])
    model = fit_language_model(docs)
    assert collect_predictions(docs, model)[1][1:] == ("und", 0.0, None)
    assert list(collect_by_id(filter_identified_languages(docs, model))) == [1]
    assert (
        collect_predictions(
            make_documents(spark, []), fit_language_model(make_documents(spark, []))
        )
        == {}
    )


def test_enforces_sample_size_and_language_count_limits(spark):
    docs = make_documents(
        spark, [(n, f"{prose(n, 20):200}", "big" if n else "small") for n in range(500)]
    )
    sample = language_id._sample_training_texts(
        docs, bytes_per_language=1000, max_languages=2
    )
    assert Counter(row.lang for row in sample.collect()) == {"big": 5, "small": 1}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(docs, max_languages=1)


def test_job_is_accurate_on_held_out_documents(spark, samples):
    data_dir = f"{samples}/sf0.01"
    docs = jobs.read_table(spark, data_dir, "documents")
    rows = jobs.document_languages(spark, data_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
