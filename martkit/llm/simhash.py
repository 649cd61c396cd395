"""SimHash fingerprints of documents and the groups that near-equal fingerprints form.

Fingerprints are compared exactly, tile against tile, with numpy's exclusive-or
and bit counts.  Rows of a tile are ordered by their number of set bits, and
stretches whose numbers differ by more than the radius are skipped.  Two
fingerprints within the radius agree on at least some of the blocks that the 64
bits are cut into, so only fingerprints that agree there share a tile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.components import connected_components
from martkit.sources.storage import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
TILE_ROWS = 4096
_STRETCH = 256  # rows compared at once

_words = re.compile(r"[^ \t-\r]+").findall
_upper_to_lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes have it set.
    """
    words = _words((text or "").translate(_upper_to_lower))
    if not words:
        return 0
    joined = " ".join(words).encode()
    # UTF-8 never uses the byte of a space inside another character.
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], 42) for s, e in zip(starts, ends[shingle_words - 1:] or [len(joined)])]
    by_byte = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(by_byte[:, b], minlength=256) @ _BYTE_BITS for b in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(compute, "long")(text)


def block_masks(count: int, radius: int) -> list[int]:
    """Masks such that fingerprints within ``radius`` bits agree under at least one of them.

    With radius + m blocks, m of them stay untouched.  m grows with the number of
    fingerprints, so that those which agree under a mask by chance stay few.
    """
    m = 1
    while count >> 64 * m // (radius + m) > TILE_ROWS and m < 4:
        m += 1
    cuts = [64 * i // (radius + m) for i in range(radius + m + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(blocks, m)]


def link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever fingerprints of the two tiles within ``radius`` connect.

    A link that joins two already connected fingerprints is left out, so there
    are fewer links than fingerprints however dense the tiles are.
    """
    left = left[np.argsort(np.bitwise_count(left), kind="stable")]
    right = right[np.argsort(np.bitwise_count(right), kind="stable")]
    ones_left, ones_right = np.bitwise_count(left).astype(int), np.bitwise_count(right).astype(int)
    group = np.arange(len(left) + len(right))  # of left's rows, then of right's
    links: list[tuple[int, int]] = []
    for at in range(0, len(left), _STRETCH):
        rows = left[at:at + _STRETCH]
        lo = np.searchsorted(ones_right, ones_left[at] - radius)
        hi = np.searchsorted(ones_right, ones_left[at + len(rows) - 1] + radius, "right")
        near = np.bitwise_count(rows[:, None] ^ right[None, lo:hi]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            others = np.flatnonzero(near[i]) + lo
            groups, first = np.unique(group[others + len(left)], return_index=True)
            new = groups != group[at + i]
            if new.any():
                links += [(at + i, j) for j in others[first[new]]]
                group[np.isin(group, groups[new])] = group[at + i]
    pairs = np.array(links, int).reshape(-1, 2)
    return left[pairs[:, 0]], right[pairs[:, 1]]


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a long, b long`` that connect the distinct values of ``fingerprint`` within ``radius``.

    Fingerprints that agree under a mask form a group.  A group larger than a tile
    is dealt into several tiles, and each pair of tiles is a group of its own to
    Spark, so no task holds more than two tiles, whatever the skew.
    """
    count = fingerprints.count()
    # Small inputs use fewer bits of each mask: full tiles cost less than many tiny groups.
    buckets = max(1, 2 * count // TILE_ROWS)
    masked = [F.struct(F.lit(i).alias("mask"), F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(
        F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long"))), F.lit(buckets)).alias("bucket"))
        for i, mask in enumerate(block_masks(count, radius))]
    placed = fingerprints.select("fingerprint", F.inline(F.array(*masked)))
    sizes = placed.groupBy("mask", "bucket").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("tiles")).cast("int")
    pairs = (placed.join(sizes, ["mask", "bucket"]).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("mask", "bucket", F.least("tile", "other").alias("low"),
                     F.greatest("tile", "other").alias("high"), "tile", "fingerprint"))

    def compare(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        in_low = group["tile"].to_numpy() == group["low"][0].as_py()
        same = group["low"][0] == group["high"][0]
        a, b = link_tiles(values[in_low], values if same else values[~in_low], radius)
        keep = a != b
        return pa.table({"a": a[keep].view(np.int64), "b": b[keep].view(np.int64)})

    return pairs.groupBy("mask", "bucket", "low", "high").applyInArrow(compare, "a long, b long")


def fingerprint_groups(marked: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, group`` for each distinct fingerprint; ``group`` is the smallest one links reach."""
    # Copies share a fingerprint: here each counts once.
    distinct = saved(marked.select("fingerprint").distinct(), "distinct")
    members = connected_components(fingerprint_links(distinct, max_bits))
    return distinct.join(members, distinct.fingerprint == members.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint long, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ by at most ``max_bits`` are linked, and
    ``component_id`` is the smallest ``doc_id`` that links can reach.  Texts without
    words have fingerprint 0 and are linked like others.  A row without an id
    keeps its place; its component is null only if no row of the group has an id.
    """
    marked = saved(docs.select("doc_id", fingerprint_of(F.col("text"), shingle_words).alias("fingerprint")),
                   "fingerprints")
    groups = saved(fingerprint_groups(marked, max_bits), "groups")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    smallest = first.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "group").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest ``doc_id``; all columns stay.

    Rows without an id are chosen only where no other row of the group has one.
    """
    rows = saved(docs.withColumns({"_row": F.monotonically_increasing_id(),
                                   "_fingerprint": fingerprint_of(F.col("text"), shingle_words)}), "marked")
    marked = rows.select("_row", "doc_id", F.col("_fingerprint").alias("fingerprint"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    # The best row of each fingerprint first, so that a large group meets in few rows.
    best = marked.groupBy("fingerprint").agg(F.min(order).alias("best"))
    chosen = best.join(fingerprint_groups(marked, max_bits), "fingerprint").groupBy("group").agg(
        F.min("best").alias("best")).select(F.col("best._row").alias("_row"))
    return rows.join(chosen, "_row", "left_semi").drop("_row", "_fingerprint")
