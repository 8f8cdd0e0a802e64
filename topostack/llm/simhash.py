"""Group near-duplicates by SimHash fingerprint (Charikar, 2002), using Golay blocking keys.

A fingerprint is split into three segments of at most 23 bits. By the pigeonhole principle, two
fingerprints within Hamming distance 2 match on one segment and differ by at most two bits in the
next, which Golay decoding tolerates. Each 35-bit key therefore combines one segment with a fuzzy
index of the next. At distances 3 to 5, two segments still differ by at most two bits each, so a
key combines a fuzzy index of each. Candidate pairs are found by joining on the key, then verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, struct
from xxhash import xxh64_intdigest

from topostack.frames import arrow_udf
from topostack.limits import Limit
from topostack.llm import golay
from topostack.llm.batches import (
    apply_sliced,
    lengths_to_offsets,
    use_small_batches,
    split_words,
)
from topostack.llm.groups import with_component_id
from topostack.llm.records import column, document_key, unwrap_record, wrap_record
from topostack.operators.joins import skew_aware_join
from topostack.storage.scratch import materialize, write_scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Fingerprints with more candidates than this on one key are linked by midpoint, not by self-join.
MAX_CANDIDATES_PER_KEY = Limit("spark.topostack.simhashKeyPartners", 32)

_N_SEGMENTS = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    words, n_words = split_words(texts)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    data = joined[0].as_buffer().to_pybytes()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    first = np.arange(counts.sum()) + np.repeat(
        lengths_to_offsets(n_words - counts)[:-1], counts
    )
    starts = word_starts[first]
    stops = word_starts[first + np.repeat(widths, counts)] - 1
    hashes = (
        xxh64_intdigest(data[a:b], HASH_SEED) for a, b in zip(starts.data, stops.data)
    )
    return np.fromiter(hashes, "<u8", len(first)), counts


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, shingle_words)
    histogram_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and ASCII-lowercased, and repeated shingles count each time.
    A text with too few words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_sliced(
        lambda texts: _compute_fingerprints(pc.ascii_lower(texts), shingle_words),
        "BIGINT",
        text,
    )


def compute_golay_keys(fingerprints: pa.Array, max_distance: int) -> pa.ListArray:
    """Compute blocking keys; any two fingerprints within ``max_distance`` bits share a key."""
    shifts = golay.WORD_BITS * np.arange(_N_SEGMENTS, dtype=np.uint64)
    unsigned = fingerprints.to_numpy().view(np.uint64)
    segments = (unsigned[:, None] >> shifts & (1 << golay.WORD_BITS) - 1).astype(
        np.int64
    )
    fuzzy = golay.fuzzy_indices(segments.ravel()).reshape(
        -1, _N_SEGMENTS, golay.MAX_INDICES
    )
    prefix = (segments[..., None] if max_distance < _N_SEGMENTS else fuzzy)[..., None]
    suffix = np.roll(fuzzy, -1, axis=1)[:, :, None, :]
    segment_idx = np.arange(_N_SEGMENTS)[:, None, None]
    keys = (segment_idx << golay.WORD_BITS | prefix) << golay.INDEX_BITS | suffix
    valid = (prefix != golay.NO_INDEX) & (suffix != golay.NO_INDEX)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(valid.sum(axis=(1, 2, 3))), keys[valid]
    )


def _find_midpoint_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    Each such pair has a midpoint within half the distance of both fingerprints. All fingerprints
    near a midpoint are linked to one hub, which keeps the cost per fingerprint constant and avoids
    pairwise comparison of dense clusters.
    """
    hub_radius = max_distance // 2
    radius = (max_distance + 1) // 2
    flips = (bits for n in range(radius + 1) for bits in combinations(range(64), n))
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    mask_sql = f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS mask"
    midpoints = nodes.selectExpr("node", mask_sql).selectExpr(
        "node", "node ^ mask AS midpoint"
    )
    hubs = (
        midpoints.groupBy("midpoint")
        .agg(
            expr(
                f"min(node) FILTER (WHERE bit_count(node ^ midpoint) <= {hub_radius}) AS a"
            ),
            count("*").alias("n"),
        )
        .filter("n > 1 AND a IS NOT NULL")
        .drop("n")
    )
    hub_links = skew_aware_join(
        midpoints, materialize(hubs), ["midpoint"], spread_by=["node"]
    )
    return hub_links.selectExpr("a", "node AS b").filter("a != b")


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` whose connected components are exactly the near-duplicate groups.

    The ``node`` column must hold distinct fingerprints.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("the distance must be from 0 to 4 bits")
    keys_udf = arrow_udf("ARRAY<BIGINT>")(
        lambda batch: compute_golay_keys(batch, max_distance)
    )
    keyed = write_scratch_table(
        nodes.select("node", explode(keys_udf("node")).alias("key")), "keys"
    ).rows
    sizes = (
        keyed.groupBy("key")
        .agg((count("*") - 1).alias("n_partners"))
        .filter("n_partners > 0")
    )
    candidates = materialize(
        skew_aware_join(keyed, materialize(sizes), ["key"], spread_by=["node"])
    ).rows

    is_hot_key = col("n_partners") > MAX_CANDIDATES_PER_KEY.get(nodes.sparkSession)
    small_buckets = candidates.filter(~is_hot_key)
    verified = (
        small_buckets.selectExpr("key", "node AS a")
        .join(small_buckets.selectExpr("key", "node AS b"), "key")
        .filter(f"a < b AND bit_count(a ^ b) <= {max_distance}")
    )
    hot_nodes = candidates.filter(is_hot_key).select("node").distinct()
    return (
        verified.select("a", "b")
        .union(_find_midpoint_links(hot_nodes, max_distance))
        .distinct()
    )


def _group_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, first_id, component_id)`` per distinct fingerprint in ``(id, node)`` rows."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id"))
    ).rows
    return with_component_id(nodes, find_near_duplicate_links(nodes, max_distance))


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints at most ``max_distance`` bits apart are linked, and ``component_id`` is the
    smallest id in the connected component. Fingerprints are deduplicated before comparison. Null
    and blank texts have fingerprint 0 and are linked as usual. Rows with a null id are linked too,
    but are ignored when choosing the component id. Duplicate rows are preserved, other columns
    are dropped, and empty input yields empty output.
    """
    node = fingerprint(column(text_col), shingle_words).alias("node")
    with use_small_batches(docs.sparkSession):
        fingerprints = write_scratch_table(
            docs.select(column(id_col).alias("id"), node), "fingerprints"
        ).rows
    groups = materialize(
        _group_fingerprints(fingerprints, max_distance).drop("first_id")
    )
    grouped = skew_aware_join(fingerprints, groups, ["node"], spread_by=["id"])
    return grouped.selectExpr("id AS doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by text hash,
    then arbitrarily.
    """
    rank = struct(
        column(id_col).isNull().alias("is_unnamed"),
        document_key(id_col, text_col).alias("key"),
    )
    ranked = docs.select(rank.alias("doc_id"), column(text_col).alias("text"))
    groups = find_near_duplicate_groups(
        ranked, shingle_words=shingle_words, max_distance=max_distance
    )
    canonical_ids = (
        groups.filter("doc_id = component_id")
        .groupBy("doc_id")
        .agg(count("*").alias("n"))
    )
    canonical_ids = materialize(canonical_ids, most=F.max("n"))
    canonical_docs = skew_aware_join(
        wrap_record(docs, doc_id=rank), canonical_ids, ["doc_id"], spread_by=["doc_id"]
    )
    if canonical_ids.totals["most"] == 1:
        return unwrap_record(canonical_docs, {})
    deduplicated = (
        canonical_docs.filter("n > 1")
        .groupBy("doc_id")
        .agg(F.first("record").alias("record"))
    )
    return unwrap_record(
        canonical_docs.filter("n = 1")
        .select("record")
        .union(deduplicated.select("record")),
        {},
    )
