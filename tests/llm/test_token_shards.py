from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brookmill.llm import plans, shard_file
from brookmill.llm.shard_file import ShardReader, ShardWriter
from brookmill.llm.simple8b import LAYOUTS, decode, encode
from brookmill.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from brookmill.llm.tokenization import TextEncoder
from brookmill.session import scoped_settings
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    checksum,
    generate_text,
    encode_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def test_plan_matches_sequential_tokenization(spark, corpus):
    ids_by_doc = {
        doc_id: encode_text(text, 2) for doc_id, text in sorted(corpus.texts().items())
    }
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), checksum(token_ids))
        for (doc_id, token_ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    assert_rows(plans.token_files(spark, corpus.path), expected)


@pytest.mark.parametrize("selector", range(16))
def test_each_layout_fills_exactly_one_word(selector):
    count, bits = LAYOUTS[selector]
    (word,) = encode(np.full(count, (1 << bits) >> 1)).words.tolist()
    assert word == selector << 60 | sum(
        (1 << bits) >> 1 << slot * bits for slot in range(count)
    )


def test_ids_beyond_sixty_bits_are_escaped():
    assert encode(
        np.array([5, -100, (1 << 60) - 2, (1 << 60) - 1, 1 << 62])
    ).escapes.tolist() == [
        -100,
        (1 << 60) - 1,
        1 << 62,
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8))
def test_simple8b_round_trips_runs_of_any_bit_width(runs):
    rng = np.random.default_rng(0)
    chunks = [
        rng.integers(0, 1 << bits, count, np.uint64).view(np.int64)
        for bits, count in runs
    ]
    token_ids = np.concatenate([np.empty(0, np.int64), *chunks])
    encoded = encode(token_ids)
    assert decode(encoded.words, encoded.escapes).tolist() == token_ids.tolist()


def test_shard_reader_supports_random_access(monkeypatch):
    monkeypatch.setattr(shard_file, "_IDS_PER_FLUSH", 700)
    token_ids = np.random.default_rng(0).choice([0, 3, 900, 49_000, -100], 5120)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream)
    for doc_id, doc_token_ids in zip(
        [None, 0, -4, 9], np.split(token_ids, [1, 800, 800])
    ):
        writer.add(doc_id, doc_token_ids)
    writer.finish()
    content = stream.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [None, 0, -4, 9],
        [0, 1, 800, 800, 5120],
    )
    for start, end in [
        (0, 5120),
        (0, 0),
        (511, 513),
        (1024, 1536),
        (4000, 4001),
        (5120, 5120),
    ]:
        assert reader.read(start, end).tolist() == token_ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-8]))


def test_edge_cases_round_trip_in_order_across_shards(spark, documents, path):
    rows = (
        EDGE_CASE_DOCUMENTS
        + [(n % 150, generate_text(n % 9, n)) for n in range(300)]
        + [(70, "hot")] * 200
    )
    output_dir = path("a b")
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            with_clashing_columns(documents(rows)),
            TextEncoder.word_bpe(2),
            output_dir,
            shard_tokens=300,
        )
    Path(output_dir, "tokens-0000000-0000000-of-a-lost-task.s8b").write_bytes(
        b"cut off"
    )
    stored_rows = read_token_shards(spark, output_dir).orderBy("start").collect()
    assert read_manifest(spark, output_dir).count() > 8
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    )
    assert actual == Counter((doc_id, *encode_text(text, 2)) for doc_id, text in rows)
    with pytest.raises(FileExistsError):
        write_token_shards(documents([]), TextEncoder.word_bpe(2), output_dir)
