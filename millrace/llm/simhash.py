"""Near-duplicate text detection using SimHash fingerprints and pigeonring filtering (Qin and Xiao, VLDB 2018).

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a segment from
which every chain of l consecutive segments differs in at most l * d / m bits. The chain's prefix is nearly equal on
both sides and serves as the shuffle key. Longer chains then prune candidate pairs before the full Hamming check.
"""

import re
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from millrace.llm.documents import filter_by_keys, apply_text_udf, row_key
from millrace.llm.groups import UnionFind, with_component_min
from millrace.llm.tiles import TILE_COLUMNS, replicate_to_tiles
from millrace.session import ship_package
from millrace.workspace import materialize

BITS = 64
HASH_SEED = 42

# Long texts are split into words in chunks of about this many bytes.
STRETCH_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s|\Z")
_TILE_KEYS = ("probe", "bucket", *TILE_COLUMNS)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the word shingles, with A-Z lowercased.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint zero.
    """
    bit_counts, n_shingles, words, start = np.zeros(BITS, np.int64), 0, [], 0
    while start < len(text):
        stop = _WHITE_SPACE.search(text, start + STRETCH_BYTES).start()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:stop].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles, start = n_shingles + len(hashes), stop
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


class ProbePlan:
    """Probes and per-chain distance thresholds for finding all fingerprint pairs within ``max_distance`` bits.

    A probe combines a starting segment with a possible location of the one differing bit its short chains allow.
    ``masks[probe]`` selects the bits that must match, and ``chains[probe, l - 1]`` the bits of its first l segments.
    """

    def __init__(self, max_distance: int, segments: int):
        if not 0 <= max_distance < segments <= BITS:
            raise ValueError(
                f"There must be more segments than differing bits, and at most {BITS}."
            )
        self.budgets = [
            length * max_distance // segments for length in range(1, segments + 1)
        ]
        bounds = [1 << (BITS * i // segments) for i in range(segments + 1)]
        segment_masks = [high - low for low, high in zip(bounds, bounds[1:])]
        self.equal_segments = self.budgets.count(0)
        prefix_length = self.equal_segments + self.budgets.count(1)
        masks, chains = [], []
        for start in range(segments):
            rotated = segment_masks[start:] + segment_masks[:start]
            for excluded_mask in rotated[self.equal_segments : prefix_length] or [0]:
                masks.append(sum(rotated[:prefix_length]) - excluded_mask)
                chains.append(list(accumulate(rotated)))
        self.masks = np.array(masks, np.uint64)
        self.chains = np.array(chains, np.uint64)

    def survivors(self, diff_bits: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the indices of pairs within every chain's threshold. The last chain is the full Hamming check."""
        candidates = np.arange(len(diff_bits))
        for length in range(self.equal_segments, len(self.budgets)):
            distances = np.bitwise_count(
                diff_bits[candidates] & self.chains[probes[candidates], length]
            )
            candidates = candidates[distances <= self.budgets[length]]
        return candidates


def fingerprint_links(
    nodes: DataFrame, plan: ProbePlan, block_rows: int = 512
) -> DataFrame:
    """Return edges (``node``, ``root``) spanning each near-duplicate group of the distinct fingerprints in ``node``."""
    ship_package(nodes.sparkSession)
    buckets = F.array(
        *(
            F.col("node").bitwiseAND(F.lit(mask))
            for mask in plan.masks.view(np.int64).tolist()
        )
    )
    bucketed = nodes.select("node", F.posexplode(buckets).alias("probe", "bucket"))
    return (
        replicate_to_tiles(
            bucketed, ["probe", "bucket"], F.lit(block_rows), visitor=F.lit(False)
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "on_right")
        .mapInArrow(
            lambda batches: (
                _link_within_tiles(tiles, plan)
                for tiles in _align_batches_to_tiles(batches)
            ),
            "node bigint, root bigint",
        )
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    columns = [batch[name].to_numpy() for name in _TILE_KEYS]
    return np.flatnonzero(
        np.r_[True, np.any([column[1:] != column[:-1] for column in columns], axis=0)]
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        if last_start := _tile_starts(batch)[-1]:
            yield batch.slice(0, last_start)
        remainder = [batch.slice(last_start)]
    yield from remainder


def _link_within_tiles(tiles: pa.RecordBatch, plan: ProbePlan) -> pa.RecordBatch:
    """Link near-duplicates within each tile. Each vectorized step compares every row with its next candidate."""
    nodes = tiles["node"].to_numpy()
    probes = tiles["probe"].to_numpy()
    on_right = tiles["on_right"].to_numpy(zero_copy_only=False)
    starts = _tile_starts(tiles)
    sizes = np.diff(starts, append=len(tiles))
    ends = np.repeat(starts + sizes, sizes)
    first_right = ends - np.repeat(np.add.reduceat(on_right, starts), sizes)
    on_diagonal = tiles["left_block"].to_numpy() == tiles["right_block"].to_numpy()

    union_find = UnionFind(len(tiles))
    left_idx = np.flatnonzero(~on_right)
    right_idx = np.where(on_diagonal[left_idx], left_idx + 1, first_right[left_idx])
    while (in_bounds := right_idx < ends[left_idx]).any():
        left_idx = left_idx[in_bounds]
        right_idx = right_idx[in_bounds]
        matches = plan.survivors(
            (nodes[left_idx] ^ nodes[right_idx]).view(np.uint64), probes[left_idx]
        )
        union_find.link(left_idx[matches], right_idx[matches])
        right_idx += 1
    roots = nodes[union_find.roots]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int | None
) -> DataFrame:
    """Return each row's ``key``, its fingerprint as ``node``, and the minimum key in its group as ``keeper``."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        fingerprints = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return np.array(fingerprints, np.uint64).view(np.int64)

    plan = ProbePlan(max_distance, segments or max_distance + 2)
    node = apply_text_udf(docs.sparkSession, compute_fingerprints, "bigint")
    members = materialize(
        docs.select(row_key(docs).alias("key"), node.alias("node")), "fingerprints"
    )
    return with_component_min(
        members,
        fingerprint_links(members.select("node").distinct(), plan),
        "key",
        "keeper",
    )


def _is_representative() -> Column:
    return (F.col("key") == F.col("keeper")).alias("kept")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int | None = None,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``fingerprint`` (hex), ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the row's connected component. Null ids sort last, so it is null only if the
    group has no other id. Null texts and texts with no words have fingerprint zero and are matched normally. Rows that
    share an id are each grouped by their own text; if they tie within a group, one text is kept. Duplicate rows get
    identical results, and texts are never truncated. Other columns are ignored, and empty input returns no rows.

    ``segments`` affects only performance: more segments mean longer keys and more probes. The default gives 10 keys of
    25 or 26 bits; 8 segments give 24 keys of 32 bits.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance, segments).select(
        "key.doc_id",
        F.format_string("%016x", "node").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
        _is_representative(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int | None = None,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, even if that row has exact duplicates."""
    key_counts = (
        _group_near_duplicates(docs, shingle_words, max_distance, segments)
        .groupBy("key", _is_representative())
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT kept OR count > 1"), "surplus")
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti")
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(docs, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
