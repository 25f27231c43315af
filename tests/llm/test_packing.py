from collections import Counter, defaultdict

import numpy as np
import pytest

from brookmill.llm import plans
from brookmill.llm.packing import MIXED_CLASS, split_into_slots, pack_documents
from brookmill.llm.tokenization import TextEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    generate_text,
    encode_text,
    with_clashing_columns,
)


def test_plan_packs_every_token_once_with_low_padding(spark, corpus):
    positions_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    ids_by_doc = {
        doc_id: encode_text(text, 1) for doc_id, text in corpus.texts().items()
    }
    for piece in plans.packed_pieces(spark, corpus.path).collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            checksum(token_ids[piece.start :][: piece.length]),
        )
        positions_by_doc[piece.doc_id] += range(piece.start, piece.start + piece.length)
        positions_by_sequence[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    assert all(
        sorted(positions_by_doc[doc_id]) == list(range(len(token_ids)))
        for doc_id, token_ids in ids_by_doc.items()
    )
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= 2048
        for positions in positions_by_sequence.values()
    )
    assert sum(map(len, ids_by_doc.values())) > 0.99 * 2048 * len(positions_by_sequence)


@pytest.mark.parametrize(("capacity", "max_slack"), [(2048, 16), (64, 0), (100, 100)])
def test_sequences_match_size_class_and_preserve_tokens_on_edge_cases(
    documents, capacity, max_slack
):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_text(n % 23, n)) for n in range(400)
    ]
    packed_df = pack_documents(
        with_clashing_columns(documents(rows)),
        TextEncoder.word_bpe(1),
        capacity,
        max_slack,
        9,
    )
    sequences = packed_df.collect()
    packed_tokens = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        n_tokens = sequence.n_tokens
        assert token_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (capacity - n_tokens)
        )
        if sequence.size_class != MIXED_CLASS:
            assert len(sequence.pieces) == sequence.size_class
            assert {capacity // piece.length for piece in sequence.pieces} == {
                sequence.size_class
            }
        for piece in sequence.pieces:
            piece_tokens = token_ids[piece.offset :][: piece.length]
            packed_tokens.update(
                (piece.doc_id, *token) for token in enumerate(piece_tokens, piece.start)
            )
    assert packed_tokens == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(encode_text(text, 1))
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_documents_are_split_only_when_capacity_or_max_slack_is_exceeded():
    assert list(split_into_slots(1020, 2048, 16)) == [(0, 1020)]
    assert list(split_into_slots(2048 + 1530, 2048, 16)) == [
        (0, 2048),
        (2048, 3072),
        (3072, 3578),
    ]
    assert list(split_into_slots(1530, 2048, 2048)) == [(0, 1530)]
