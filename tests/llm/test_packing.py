import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tallyhouse.llm import jobs, tokenizing
from tallyhouse.llm.packing import (
    CapacitySegmentTree,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tallyhouse.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.samples import (
    to_multiset,
    make_documents,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    "It's",
    "'ll",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "É",
    "e\u0301",
    "\u0338",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "Word",
    "42",
]
EDGE_CASE_STRINGS += [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u2003",
    "\x00",
    ".",
    "!?",
    "<",
    "'",
    "漢字",
    "🙂",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(jobs.TOKENIZER_FILE)


def assert_no_gaps(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@pytest.mark.parametrize(
    "name, by_word", [(jobs.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    latin1_text = strategies.text(strategies.characters(max_codepoint=255))
    fragments = (
        strategies.sampled_from(EDGE_CASE_STRINGS) | latin1_text | strategies.text()
    )

    @settings(max_examples=300, database=None, deadline=None, derandomize=True)
    @given(strategies.lists(strategies.lists(fragments).map("".join), min_size=1))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
        ] == expected

    assert_ids_match()
    assert encoder._by_word == by_word


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_selects_best_fit_bin(capacity):
    rng, tree, remaining = random.Random(capacity), CapacitySegmentTree(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit = min((free for free in remaining if free >= length), default=capacity)
        bin_index, offset = tree.place(length)
        remaining += [capacity] * (bin_index == len(remaining))
        assert remaining[bin_index] == best_fit == capacity - offset
        remaining[bin_index] -= length
    with pytest.raises(ValueError, match="does not fit"):
        tree.place(capacity + 1)


def test_packed_sequences_round_trip_all_documents(spark, scattered, vocabulary):
    rows = [(n, prose(n, n % 23)) for n in range(200)] + [
        (303, prose(0, 9000)),
        (304, "a " * 23),
    ]
    rows += [(300, None), (301, ""), (None, "no id"), (302, "twice"), (302, "twice")]
    chunks = tokenize_and_chunk(
        with_conflicting_columns(make_documents(spark, rows)),
        vocabulary,
        end_id=2,
        capacity=24,
    )
    packed = pack_chunks(chunks, capacity=24, n_shards=3)
    assert assert_no_gaps(packed.collect(), 24) > 0.98
    layout_cols = ["doc_id", "start", "sequence_id", "offset"]
    assert to_multiset(packed, *layout_cols) == to_multiset(
        pack_chunks(chunks.repartition(5), 24, 3), *layout_cols
    )

    restored = Counter()
    for sequence in assemble_sequences(packed, capacity=24, pad_id=0).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_padding = (
            0 if sequence.n_tokens in (1, 2, 4, 8, 16) else 24 - sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [0] * n_padding
        for chunk in sequence.pieces:
            restored.update(
                (chunk.doc_id, chunk.start + i, ids[chunk.offset + i])
                for i in range(chunk.length)
            )
    tokenizer = Tokenizer.from_str(vocabulary)
    encoded = (
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    assert restored == Counter(
        (doc_id, i, token) for doc_id, ids in encoded for i, token in enumerate(ids)
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        pack_chunks(
            tokenize_and_chunk(make_documents(spark, []), vocabulary, 2, 8), 8, 1
        ).collect()
        == []
    )


def test_job_packs_all_tokens_with_minimal_padding(spark, samples, vocabulary):
    data_dir = f"{samples}/sf0.01"
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = []
    for doc in jobs.read_table(spark, data_dir, "documents").collect():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2], "<u4"
        )
        slices = (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
        expected += [
            (doc.doc_id, start, len(chunk_ids), zlib.crc32(chunk_ids), len(ids))
            for start, chunk_ids in slices
        ]
    chunks = jobs.packed_pieces(spark, data_dir).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert assert_no_gaps(chunks, 4096) > 0.99
