"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected component is a
group. Fingerprints are deduplicated before the search, so exact duplicates add nothing to its cost.

All functions here use the full text. A text that is null or has no words gets fingerprint zero and is linked like any
other. Each row is fingerprinted from its own text, even if its id is null or duplicated, and empty input returns no
rows. Other columns may have any name.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json

from brookmill.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_pairs
from brookmill.llm.rows import to_keyed_rows, row_key
from brookmill.llm.words import map_text_blocks
from brookmill.operators.components import connected_components
from brookmill.operators.ordering import top_per_key
from brookmill.operators.skew import join_skewed
from brookmill.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the XXH64 hashes of all shingles, including duplicates.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with too few words is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_blocks(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest non-null ``doc_id``)."""
    fingerprints, members = _group_by_fingerprint(
        documents, shingle_words, max_distance
    )
    component_ids = members.groupBy("group").agg(
        F.min("first")["key"]["doc_id"].alias("component_id")
    )
    labelled = join_skewed(
        fingerprints, join_skewed(members, component_ids, "group"), "fingerprint"
    )
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Nulls sort last and a hash breaks ties."""
    _, members = _group_by_fingerprint(documents, shingle_words, max_distance)
    canonical_keys = members.groupBy("group").agg(F.min("first")["key"].alias("key"))
    deduplicated = top_per_key(
        to_keyed_rows(documents),
        ["key"],
        [to_json(col("row").dropFields("text"))],
        1,
        into="copy",
    )
    return deduplicated.join(canonical_keys, "key", "semi").select("row.*")


def _group_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and each distinct fingerprint's ``first`` row and ``group``."""
    simhash = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(row_key().alias("key"), simhash))
    first_row = F.min(
        struct(col("key.doc_id").isNull().alias("nameless"), "key")
    ).alias("first")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(first_row)
    )
    components = connected_components(
        find_hamming_pairs(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return fingerprints, materialize(
        members.withColumn("group", coalesce("group", "fingerprint"))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprints = b"".join(
        _compute_simhash(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(np.frombuffer(fingerprints, np.int64))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(votes > len(hashes) // 2).tobytes()
