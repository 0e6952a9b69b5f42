"""Near-duplicate documents by SimHash, with every pair within the radius found.

A document's fingerprint takes the majority of each bit over the hashes of
its word shingles. Fingerprints are compared by covering locality-sensitive
hashing: each of the 64 bits gets a non-zero label of ``radius + 1`` bits, and
each non-zero vector of that length gives one mask, made of the bits whose
label has an odd overlap with it. The labels of ``radius`` differing bits
never span the whole space, so some vector overlaps none of them oddly, and
that vector's mask leaves all differing bits out: the pair shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.buckets import comparison_tasks, group_bounds, whole_groups
from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import saved
from trafficlens.llm.words import split_words, text_slices

BITS = 64
HASH_SEED = 42
MAX_BUCKET_ROWS = 4096
# Groups up to this size are compared all at once, by shifting the whole batch.
SMALL_GROUP = 16


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any ``radius`` given bits."""
    labels = [1 + bit % (2 ** (radius + 1) - 1) for bit in range(BITS)]
    return [
        sum(1 << bit for bit, label in enumerate(labels) if (label & vector).bit_count() % 2)
        for vector in range(1, 2 ** (radius + 1))
    ]


def shingle_hashes(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of the texts in order, and where each text's hashes begin.

    A text with fewer words than a shingle has one hash, that of all its
    words; a text without words has none.
    """
    words, offsets = split_words(texts)
    lengths = np.diff(np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]) if len(words) else np.zeros(0, np.int64)
    ends = np.cumsum(lengths + 1, dtype=np.int64) - 1
    begins = ends - lengths
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, ord(" "), np.uint8)
    if len(words):
        is_text = np.ones(len(joined), bool)
        is_text[ends] = False
        first = np.frombuffer(words.buffers()[1], np.int32)[words.offset]
        joined[is_text] = np.frombuffer(words.buffers()[2], np.uint8)[first : first + int(lengths.sum())]
    counts = np.diff(offsets)
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    starts = np.concatenate(([0], np.cumsum(shingles)))
    head = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], shingles)
    tail = np.minimum(head + shingle_words - 1, np.repeat(offsets[1:] - 1, shingles))
    data, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip(begins[head].tolist(), ends[tail].tolist())
    return np.fromiter((digest(data[a:b], HASH_SEED) for a, b in spans), np.uint64, len(head)), starts


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One 64-bit value per text: bits set in over half of its hashes, 0 without hashes."""
    counts = np.diff(starts)
    # Eight one-byte counters fit into a 64-bit word, so runs of up to 255
    # hashes are added eight bits at a time before the counts are widened.
    runs = -(-counts // 255)
    run_ends = np.concatenate(([0], np.cumsum(runs)))
    inner = np.arange(run_ends[-1]) - np.repeat(run_ends[:-1], runs)
    run_starts = np.repeat(starts[:-1], runs) + 255 * inner
    result = np.zeros(len(counts), np.uint64)
    if not len(run_starts):
        return result
    filled = counts > 0
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        by_run = np.add.reduceat(lanes, run_starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(by_run, run_ends[:-1][filled], axis=0, dtype=np.int64)
        over_half = 2 * totals > counts[filled][:, None]
        places = np.uint64(1) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(shift))
        result[filled] |= (over_half * places).sum(axis=1, dtype=np.uint64)
    return result


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fp)`` with the 64-bit fingerprint as a signed bigint."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            bits = majority_bits(*shingle_hashes(part.column("text"), shingle_words))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all prints connected by distances within ``radius``, at most one per print."""
    left, linked, roots = np.arange(len(prints)), [], []
    while len(left):
        root, left = left[0], left[1:]
        open_ends = [root]
        while open_ends and len(left):
            near = np.bitwise_count(prints[left] ^ prints[open_ends.pop()]) <= radius
            found = left[near]
            left = left[~near]
            linked.append(found)
            roots.append(np.full(len(found), root))
            open_ends.extend(found)
    return np.concatenate(linked or [left]), np.concatenate(roots or [left])


def links_in_groups(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of linked prints that share a key; rows are sorted by key."""
    bounds = group_bounds(keys)
    sizes = np.diff(bounds)
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    heads, tails = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(int(sizes.max(initial=1)), SMALL_GROUP)):
        near = (keys[step:] == keys[:-step]) & small[step:] & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= radius)
        heads.append(np.flatnonzero(near))
        tails.append(heads[-1] + step)
    for group in np.flatnonzero(sizes > SMALL_GROUP):
        a, b = spanning_links(prints[bounds[group] : bounds[group + 1]], radius)
        heads.append(a + bounds[group])
        tails.append(b + bounds[group])
    return np.concatenate(heads), np.concatenate(tails)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between nodes whose distinct prints differ in at most ``radius`` bits.

    ``prints`` has one row ``(node, fp)`` per distinct print. The links
    connect everything that all such pairs would connect, without listing
    all pairs of a large group.
    """
    masks = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m).cast("bigint") for m in covering_masks(radius)])
    rows = prints.select("node", "fp", F.posexplode(masks).alias("_table", "_mask")).select(
        "node", "fp", F.xxhash64("_table", F.col("fp").bitwiseAND(F.col("_mask"))).alias("bucket")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches):
            bits = group["fp"].to_numpy().view(np.uint64)
            a, b = links_in_groups(group["task"].to_numpy(), bits, radius)
            nodes = group["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    tasks = comparison_tasks(rows, "fp", MAX_BUCKET_ROWS).select("task", "node", "fp")
    return tasks.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and blank texts have fingerprint zero and are linked like any
    other. Rows with a null ``doc_id`` get the component of their
    fingerprint, or null if no row with an id shares it. Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    marked = saved(fingerprint_documents(docs, shingle_words), "fingerprints")
    prints = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(prints.where("node is not null"), radius))
    named = prints.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the smallest ``doc_id`` stays.

    Rows that share that ``doc_id`` all stay, and so do rows without one.
    """
    groups = near_duplicates(docs, shingle_words, radius)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
