"""Test that packed sequences unpack to the same token IDs as tokenizing each full text directly."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from countyworks.llm import jobs, tokens
from countyworks.llm.packing import assemble_sequences, pack_pieces
from countyworks.llm.tokens import Encoder, WordEncoder
from tests.llm.made_up import with_clashing_columns
from tests.support.compare import records, tuples
from tests.support.tables import read_rows


def tokenizer_path(name: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, path) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_job_packs_documents_without_gaps_or_overlaps(spark, small_location):
    rows = read_rows(small_location, "documents")
    token_ids_by_doc = {
        row["doc_id"]: [*token_ids, 2]
        for row, token_ids in zip(
            rows, reference_token_ids([row["text"] for row in rows], tokenizer_path())
        )
    }
    position, packed_counts = 0, Counter()
    for piece in records(
        jobs.packed_pieces(spark, small_location).orderBy("sequence_id", "offset")
    ):
        token_ids, start, length = (
            token_ids_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, 4096
        ) and piece["offset"] + length <= 4096
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[start : start + length], "<u4")
        )
        position += length
        packed_counts[piece["doc_id"]] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


@pytest.mark.parametrize(
    ("name", "kind"),
    [(jobs.TOKENIZER_FILE, WordEncoder), ("byte_bpe_50k.json", Encoder)],
)
def test_edge_case_rows_round_trip(documents, odd_rows, small_batches, name, kind):
    df = with_clashing_columns(documents(odd_rows))
    encoder = kind(tokenizer_path(name))
    pieces_df = pack_pieces(df, encoder, end_id=2, sequence_length=1000)
    sequences = records(
        assemble_sequences(pieces_df, pad_id=7, sequence_length=1000).orderBy(
            "sequence_id"
        )
    )
    expected = [
        token
        for token_ids in reference_token_ids(
            [text for _, text in odd_rows], tokenizer_path(name)
        )
        for token in (*token_ids, 2)
    ]
    actual = np.frombuffer(
        b"".join(sequence["ids"] for sequence in sequences), "<u4"
    ).tolist()
    assert actual == expected + [7] * (-len(expected) % 1000)
    packed_doc_ids = [
        piece["doc_id"]
        for sequence in sequences
        for piece in sequence["boundaries"]
        if piece["start"] == 0
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in odd_rows]


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_word_encoder_matches_reference_tokenizer(dice, monkeypatch, budget):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", budget)
    symbols = [*"aAb1'sİßΣ.  \n\t\x0b\x1c\x00\x85 ́̈́क़가 中\U0001f600", "<|endoftext|>"]
    symbols += [*"ÉéЖJ,!   ", "\N{COMBINING CARON}", "<|ENDOFTEXT|>"]
    encoder = WordEncoder(tokenizer_path())
    for _ in range(2):
        texts = [
            "".join(dice.choices(symbols, k=dice.randrange(25))) for _ in range(2000)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            texts, tokenizer_path()
        )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize(
    ("n_documents", "lengths"), [(0, []), (3, [(8,)]), (4, [(4,)])]
)
def test_sequence_with_power_of_two_length_is_not_padded(
    documents, n_documents, lengths
):
    pieces_df = pack_pieces(
        documents([""] * n_documents),
        Encoder(tokenizer_path()),
        end_id=2,
        sequence_length=8,
    )
    assert (
        tuples(
            assemble_sequences(pieces_df, pad_id=0, sequence_length=8).selectExpr(
                "length(ids) DIV 4"
            )
        )
        == lengths
    )
