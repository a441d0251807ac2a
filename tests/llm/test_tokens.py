"""Tests for token encoding, sequence packing and token files, using the tokenizer as the reference."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
)
from tillflow.llm.packing import SequencePacker, assemble_sequences, pack_documents
from tillflow.llm.token_files import (
    ShardReader,
    from_planes,
    read_token_files,
    to_planes,
    write_token_files,
)
from tillflow.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, vocabulary_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END = 1


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, END)
        for text in texts
    ]


def unpack_token_ids(token_ids):
    return tuple(np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist())


def encode_to_tuples(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), END)
    return [
        tuple(doc_token_ids.tolist()) for doc_token_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_tokenizer_despite_cache_overflow(name):
    fragments = [
        *" \n\t\r\xa0 \x85\x1caZ7.,'!<é́Σİ漢🙂",
        " ",
        " ",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6000)]
    encoder = Encoder(
        Tokenizer.from_file(vocabulary_path(name)).to_str(), cached_words=500
    )
    assert [
        ids
        for n in range(0, 6000, 1000)
        for ids in encode_to_tuples(encoder, texts[n : n + 1000])
    ] == reference_token_ids(name, texts)


def test_prepend_normalizer_falls_back_to_whole_text_encoding():
    tokenizer_config = json.loads(
        Tokenizer.from_file(vocabulary_path(BYTE_BPE)).to_str()
    )
    tokenizer_config = json.dumps(
        {**tokenizer_config, "normalizer": {"type": "Prepend", "prepend": "#"}}
    )
    expected = Tokenizer.from_str(tokenizer_config).encode("two words").ids
    assert encode_to_tuples(Encoder(tokenizer_config), ["two words"]) == [
        (*expected, END)
    ]


def reference_packing(packer, lengths):
    """Compute the expected placements with a naive, heap-free version of the packing algorithm."""
    sequences = [[] for _ in range(-(-sum(lengths) // packer.capacity))]
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    pieces = []
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        free_capacities = [packer.capacity - sum(sequence) for sequence in sequences]
        if candidates := [
            index for index, free in enumerate(free_capacities) if free >= -neg_length
        ]:
            sequence_index = min(
                candidates, key=lambda index: sum(map(packer.cost, sequences[index]))
            )
        elif max(free_capacities) >= packer.min_cut:
            sequence_index = free_capacities.index(max(free_capacities))
        else:
            sequence_index, sequences = len(sequences), [*sequences, []]
        length = min(-neg_length, packer.capacity - sum(sequences[sequence_index]))
        pieces.append(
            (sequence_index, sum(sequences[sequence_index]), doc_index, start, length)
        )
        sequences[sequence_index].append(length)
        pending += [(neg_length + length, doc_index, start + length)] * (
            length < -neg_length
        )
    return sorted(pieces)


@given(st.lists(st.integers(1, 150), max_size=40))
@settings(deadline=None, database=None)
def test_assigns_longest_document_to_lowest_cost_sequence_with_capacity(lengths):
    # Costs are exact in floating point at this hidden size, so ties do not depend on summation order.
    packer = SequencePacker(capacity=64, hidden_size=16 / 6, min_gap_share=1 / 16)
    assert packer.place(lengths) == reference_packing(packer, lengths)


def test_attention_cost_of_one_long_piece_exceeds_two_with_more_total_tokens():
    pieces = SequencePacker(capacity=100, hidden_size=1).place([60, 35, 35, 10])
    assert [
        (sequence_index, doc_index) for sequence_index, _, doc_index, _, _ in pieces
    ] == [(0, 0), (1, 1), (1, 2), (1, 3)]


def test_packs_every_token_exactly_once_with_bounded_padding(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(document(100 + n, generate_text(n, n)) for n in range(150)),
        *[document(8, generate_text(8))] * 400,
    ]
    documents_df = make_documents_df(spark, rows)
    pieces_df = pack_documents(
        documents_df,
        vocabulary_path(BYTE_BPE),
        END,
        SequencePacker(capacity=512),
        pool_bytes=60_000,
    )
    tokens_by_document = defaultdict(tuple)
    tokens_by_sequence = defaultdict(tuple)
    pieces = pieces_df.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            len(tokens_by_document[piece.document_no, piece.doc_id, piece.doc_tokens])
            == piece.start
        )
        tokens_by_document[
            piece.document_no, piece.doc_id, piece.doc_tokens
        ] += unpack_token_ids(piece.token_ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            len(tokens_by_sequence[piece.sequence_id])
            == piece.offset
            <= 512 - piece.length
        )
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.token_ids)

    expected = zip(rows, reference_token_ids(BYTE_BPE, [row["text"] for row in rows]))
    assert Counter(
        (*key[1:], ids) for key, ids in tokens_by_document.items()
    ) == Counter((row["doc_id"], len(ids), ids) for row, ids in expected)
    padding_by_pool = Counter()
    for sequence_id, ids in tokens_by_sequence.items():
        padding_by_pool[sequence_id >> 32] += 512 - len(ids)
    # Each pool uses as few sequences as possible. The pool skewed by the duplicated row is packed in three batches.
    [skewed_pool] = {piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 8}
    assert (
        padding_by_pool.pop(skewed_pool) < 3 * 512
        and max(padding_by_pool.values()) < 512
    )
    assert {
        row.sequence_id: unpack_token_ids(row.token_ids)
        for row in assemble_sequences(pieces_df, 7, 512).collect()
    } == {
        sequence_id: ids + (7,) * (512 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }


def test_packing_does_not_depend_on_partitions(spark):
    documents_df = make_documents_df(
        spark, [document(n, generate_text(n % 9, 40)) for n in range(60)]
    )
    single_partition_df, multi_partition_df = (
        pack_documents(documents_df.repartition(n), vocabulary_path(BYTE_BPE), END)
        for n in (1, 3)
    )
    assert collect_sorted_rows(single_partition_df) == collect_sorted_rows(
        multi_partition_df
    )


@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=30),
    st.sampled_from([1, 8]),
)
@settings(deadline=None, database=None)
def test_plane_encoding_round_trips_token_ids(ids, plane_bits):
    assert (
        from_planes(
            to_planes(np.array(ids, TOKEN_ID_DTYPE), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path, plane_bits):
    options = {"plane_bits": plane_bits, "block_ids": 4099, "shards": 3}
    output_dir = tmp_path / "with space"
    write_token_files(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS),
        str(output_dir),
        vocabulary_path(WORD_BPE),
        END,
        **options,
    )
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = zip(
        [row["doc_id"] for row in EDGE_CASE_DOCUMENTS],
        reference_token_ids(WORD_BPE, [row["text"] for row in EDGE_CASE_DOCUMENTS]),
    )
    assert Counter(
        (row.doc_id, unpack_token_ids(row.token_ids)) for row in stored_rows
    ) == Counter(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        -5,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
        7,
        7,
        9,
        1 << 62,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    token_stream = [
        token for row in stored_rows for token in unpack_token_ids(row.token_ids)
    ]
    assert sum(
        file.stat().st_size for file in (output_dir / "planes").iterdir()
    ) < 2 * len(token_stream)
    shard = (
        spark.read.parquet(str(output_dir / "shards")).orderBy("n_tokens").tail(1)[0]
    )
    assert (
        ShardReader(output_dir.as_uri(), shard.shard).read(4000, 5000).tolist()
        == token_stream[shard.start + 4000 :][:5000]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []),
            str(output_dir),
            vocabulary_path(WORD_BPE),
            END,
        )


def test_empty_input_produces_no_pieces_or_shards(spark, tmp_path):
    assert pack_documents(
        make_documents_df(spark, []), vocabulary_path(BYTE_BPE), END
    ).isEmpty()
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), vocabulary_path(WORD_BPE), END
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
