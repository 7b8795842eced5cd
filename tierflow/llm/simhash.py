"""SimHash near-duplicates through a byte-position inverted index.

A text's fingerprint has 64 bits: bit *b* is set if it is set in more than
half of the hashes of the text's word shingles.  Texts whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked texts form groups.

Two fingerprints that differ in at most *k* bits differ in at most *k* of
their 8 bytes, so they share at least ``8 - k`` bytes at equal positions.
The inverted index has one posting for every choice of that many positions
and the bytes found there.  Fingerprints with enough shared bytes, and no
others, meet in a posting, which makes their tally of shared bytes reach the
guaranteed minimum without counting the far more common single matches.
Members of a posting can differ in *k* bytes only, so a posting holds at most
``256 ** k`` distinct fingerprints however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.components import connected_components
from tierflow.llm.ragged import positions, starts_of
from tierflow.llm.storage import bound_batches, materialize, read_texts

SEED = 42
BYTES = 8
#: Postings up to this size are compared pair by pair, larger ones by looking up every near value.
PAIRWISE = 64


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text as a long.

    Letters A-Z are lower-cased; words are runs without ASCII white space.  A
    text with fewer words than a shingle is one shingle; null texts and texts
    without words have fingerprint zero.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), np.uint64)
        for i, value in enumerate(texts):
            if value:
                out[i] = fingerprint(value, shingle_words)
        return pd.Series(out.view(np.int64))

    return fingerprints(text)


def fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    first = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    last = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def near_fingerprints(fingerprints: DataFrame, column: str, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)``, ``a < b``, between distinct fingerprints at most ``max_bits`` bits apart.

    ``max_bits`` is at most 3, which bounds a posting.  Nulls link with nothing.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    bound_batches(fingerprints.sparkSession)
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(mask).alias("mask"), value.bitwiseAND(F.lit(mask)).alias("bytes"))
                     for mask in _masks(max_bits)])
    # A fingerprint is small and becomes many rows, so the few tasks that Spark would plan for the small input are not enough.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fingerprints.select(F.col(column).alias("fingerprint")).where(value.isNotNull()).distinct().repartition(tasks)
    postings = (spread.select("fingerprint", F.inline(keys))
                .groupBy("mask", "bytes").agg(F.collect_list("fingerprint").alias("members"))
                .where(F.size("members") > 1))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            a, b = near_members(members.flatten().to_numpy(), np.diff(members.offsets.to_numpy()),
                                batch.column("mask").to_numpy(), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return postings.select("mask", "members").mapInArrow(links, "a long, b long").distinct()


def _masks(max_bits: int) -> list[int]:
    """One mask for each choice of the byte positions that near fingerprints share at least."""
    chosen = [sum(0xFF << (8 * i) for i in kept) for kept in combinations(range(BYTES), BYTES - max_bits)]
    return np.array(chosen, np.uint64).view(np.int64).tolist()


def near_members(values: np.ndarray, sizes: np.ndarray, masks: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified pairs within postings, which lie one after another in ``values``.

    Small postings are compared pair by pair.  In a large one every member
    looks up the values that differ from it in up to ``max_bits`` of the bits
    outside the shared bytes, so the work stays in proportion to its size.
    """
    found = [np.empty((2, 0), np.int64)]
    starts, small = starts_of(sizes), sizes <= PAIRWISE
    left = positions(starts[small], sizes[small])
    room = np.repeat((starts + sizes)[small], sizes[small]) - left
    for step in range(1, int(sizes[small].max(initial=0))):
        a = left[room > step]
        near = np.bitwise_count((values[a] ^ values[a + step]).view(np.uint64)) <= max_bits
        found.append(np.stack([values[a][near], values[a + step][near]]))
    for i in np.flatnonzero(~small):
        members = np.sort(values[starts[i] : starts[i] + sizes[i]])
        free = [b for b in range(64) if not int(masks[i]) >> b & 1]
        for flipped in (c for k in range(1, max_bits + 1) for c in combinations(free, k)):
            wanted = members ^ np.array(sum(1 << b for b in flipped), np.uint64).view(np.int64)
            at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
            hit = (members[at] == wanted) & (members < wanted)
            found.append(np.stack([members[hit], wanted[hit]]))
    a, b = np.concatenate(found, axis=1)
    return np.minimum(a, b), np.maximum(a, b)


def simhash_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Return ``(id, fingerprint, component)`` for every row of ``docs``.

    ``component`` is the smallest id among the rows reachable over links, the
    row itself included; it is null only if all of them have a null id.  Equal
    texts share a fingerprint and so a group; repeated rows each get a row.
    Null and empty texts have fingerprint zero and are linked like any other.
    """
    bound_batches(docs.sparkSession)
    marked = materialize(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")),
                         "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(near_fingerprints(first, "fingerprint", max_bits), "a", "b")
    grouped = (first.join(linked, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component")
    return marked.join(groups, "fingerprint").select("id", "fingerprint", "component")


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (3-word shingles, 2 bits)."""
    groups = simhash_groups(read_texts(spark, folder, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
