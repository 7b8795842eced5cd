"""Near-duplicate lines across documents by an exact set-similarity join.

A line is the set of its lower-cased words.  A line is removed if an earlier
one, in the order of document and place, has a Jaccard similarity of at least
``similarity`` to it.  Equal sets are joined first, so every distinct set is
compared once, however often it is repeated.

Words are ordered by rarity over the whole corpus.  Two similar sets share a
word among the rarest few of each, their prefixes; an index of prefix words
brings such sets together.  Length, position and a sketch of the symmetric
difference rule out most pairs without losing one, and the rest are verified
on their whole sets.  Each set is compared with the earliest candidates first
and is done once one is verified, so a group of near copies costs about one
comparison per member instead of one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.ragged import positions, starts_of
from tierflow.llm.storage import bound_batches, materialize, read_texts

#: Word counts are kept by this many bits of the words' hashes, so the table has a bound.
COUNT_BITS = 21
#: A word is a class of rarity (the high bits) and this many bits of its hash.
WORD_BITS = 36
CLASSES = 256
#: Members of an index entry that are compared in one task; words that may have more are dealt over several.
CHUNK = 50_000
#: Index entries up to this size are compared together, pair by pair.
PAIRWISE = 256
#: Pairs of a larger entry that are looked at in one step.
STEP_PAIRS = 1_000_000
#: Rows of the index that are looked at together, on average.
GATHERED = 200_000
#: Candidates proposed for a set, earliest first: a few, more if none of them holds, and then all.
PROPOSED = (4, 64, 1 << 62)
#: Small records travel in bulk: a row holds the bytes of all records that a batch has for one part of the work.
PACKED = "part int, records binary"
#: How often a slot of word hashes was seen.
COUNT = np.dtype([("slot", np.int32), ("n", np.int64)])
#: A set in the index entry of one of its prefix words; ``low`` and ``high`` are the chunks that the entry compares.
MEMBER = np.dtype([("word", np.int64), ("rank", np.int64), ("sketch_a", np.uint64), ("sketch_b", np.uint64), ("size", np.int32),
                   ("place", np.int32), ("low", np.int32), ("high", np.int32), ("open", np.bool_)])


def ordered(records: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``records[order]``, moved as plain bytes, which is much faster than field by field."""
    return records.view(np.dtype((np.void, records.itemsize)))[order].view(records.dtype)


def packed(parts: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its records."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[:len(parts)])
    offsets = np.append(starts, len(parts)) * records.itemsize
    rows = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ordered(records, order).tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(parts[starts].astype(np.int32)), rows], ["part", "records"])


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


#: What a byte adds to the hash of its word: nothing for white space, the same for A-Z as for a-z.
#: A zero byte takes the place of the blank, which no word holds.
BYTE_VALUES = bytes(0 if chr(b) in " \t\n\v\f\r" else b or 0x20 for b in bytes(range(256)).lower())
#: Bytes hashed in one step, and the powers of an odd number that tell their places apart.
#: A step ends with a whole word, so there are powers for more bytes than that.
STEP_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (np.cumprod(np.full(2 * STEP_BYTES, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the word that begins at each of ``starts`` and ends at white space or at the next start.

    Every byte's value is multiplied by a power for its place.  The sum over a
    word, divided by the power of the word's own place, depends on the word alone.
    """
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = int(np.searchsorted(starts, starts[at] + STEP_BYTES))
        part = values[starts[at] : starts[to] if to < len(starts) else len(values)]
        # Only a very long word reaches beyond the prepared powers.
        powers = POWERS[: len(part)] if len(part) <= len(POWERS) else np.cumprod(np.full(len(part), BASE, np.uint64))
        places = starts[at:to] - starts[at]
        hashes[at:to] = np.add.reduceat(part * powers, places) * INVERSES[places]
        at = to
    return mix(hashes)


def hashed_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all lines with a word: their words' hashes one after another, word counts, and the text and line they are.

    ``texts`` holds no nulls.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    first = ends[:-1] - ends[0]
    values = np.frombuffer(data.tobytes().translate(BYTE_VALUES), np.uint8)
    space = values == 0
    begins = np.append(True, space)[:-1]
    begins[first] = True
    words = np.flatnonzero(begins & ~space)
    breaks = np.flatnonzero(data == 0x0A)
    lines = np.sort(np.concatenate([first, breaks + 1]))
    counts = np.diff(np.append(np.searchsorted(words, lines), len(words)))
    lines, counts = lines[counts > 0], counts[counts > 0]
    text = np.searchsorted(first, lines, "right") - 1
    number = np.searchsorted(breaks, lines) - np.searchsorted(breaks, first)[text]
    return word_hashes(values, words), counts, text, number.astype(np.int32)


def line_sets(hashes: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of every line, rarest first, and how many each line has."""
    words = rarity[hashes >> np.uint64(64 - COUNT_BITS)].astype(np.uint64) << np.uint64(WORD_BITS)
    words |= hashes & np.uint64((1 << WORD_BITS) - 1)
    sets, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    # The number of a line and a word fit in one sortable integer for this many lines.
    lines, most = np.repeat(np.arange(len(counts)), counts), 1 << (64 - WORD_BITS - 8)
    for at in range(0, len(counts), most):
        chosen = slice(*np.searchsorted(lines, [at, at + most]))
        key = np.sort((lines[chosen] - at).astype(np.uint64) << np.uint64(WORD_BITS + 8) | words[chosen])
        key = key[np.append(True, key[1:] != key[:-1])]
        sets.append(key & np.uint64((1 << WORD_BITS + 8) - 1))
        sizes.append(np.bincount((key >> np.uint64(WORD_BITS + 8)).astype(np.int64), minlength=min(most, len(counts) - at)))
    return np.concatenate(sets), np.concatenate(sizes)


def needed_overlap(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Words that sets of these sizes share at least if they are similar."""
    return np.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)


def count_words(texts: DataFrame) -> np.ndarray:
    """Rarity class of every slot of word hashes, from counts over all texts.

    The classes grow with the logarithm of the count; class zero means that
    the slot was seen once, so its word is in one line only.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            hashes = hashed_lines(batch.column("text"))[0]
            np.add.at(counts, (hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        seen = np.flatnonzero(counts)
        records = np.empty(len(seen), COUNT)
        records["slot"], records["n"] = seen, counts[seen]
        yield packed(seen >> COUNT_BITS - 10, records)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for row in batch.column("records"):
                records = np.frombuffer(row.as_buffer(), COUNT)
                counts[records["slot"]] += records["n"]
        slots = np.flatnonzero(counts > 1)
        classes = np.minimum(np.ceil(np.log2(counts[slots]) * 6), CLASSES - 1)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(classes.astype(np.int32))], ["slot", "class"])

    counted = texts.select("text").mapInArrow(count, PACKED).repartition("part").mapInArrow(add_up, "slot int, class int").toArrow()
    rarity = np.zeros(1 << COUNT_BITS, np.uint8)
    rarity[counted["slot"].to_numpy()] = counted["class"].to_numpy()
    return rarity


def index_lines(texts: DataFrame, rarity: np.ndarray, similarity: float, id_type: str) -> DataFrame:
    """One row per line with a word: its place, its set's hash and size, and its prefix and sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts, doc, line = hashed_lines(batch.column("text"))
            words, sizes = line_sets(hashes, counts, rarity)
            starts = starts_of(sizes)
            if not len(sizes):
                continue
            mixed = mix(words)
            whole = np.add.reduceat(mixed, starts)
            bit = np.uint64(1) << (mixed & np.uint64(63))
            high = (mixed >> np.uint64(6) & np.uint64(1)).astype(bool)
            sketches = [np.bitwise_xor.reduceat(np.where(part, bit, np.uint64(0)), starts) for part in (high, ~high)]
            prefix = (sizes - np.ceil(similarity * sizes - 1e-9) + 1).astype(np.int64)
            heads = words[positions(starts, prefix)].view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)
            docs = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(docs), batch.column("doc").take(docs), pa.array(line), pa.array(whole.view(np.int64)),
                 pa.array(sizes.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(heads)),
                 *[pa.array(s.view(np.int64)) for s in sketches]],
                ["id", "doc", "line", "set", "size", "prefix", "sketch_a", "sketch_b"])

    return texts.mapInArrow(describe, f"id {id_type}, doc long, line int, set long, size int, prefix array<long>, sketch_a long, sketch_b long")


class Members:
    """Members of index entries, those of one entry together and sorted by their place in the corpus."""

    def __init__(self, members: np.ndarray, similarity: float):
        self.rank, self.open, self.similarity = members["rank"].copy(), members["open"].copy(), similarity
        self.size, self.place = members["size"].astype(np.int64), members["place"].astype(np.int64)
        self.sketch_a, self.sketch_b = members["sketch_a"].copy(), members["sketch_b"].copy()
        self.chunk = chunk_of(self.rank, chunks_of(members["word"]))

    def may_match(self, a: np.ndarray, b: np.ndarray, across: np.ndarray) -> np.ndarray:
        """False only for pairs that cannot be similar, that another entry compares, or whose later member is decided."""
        sizes = self.size[a] + self.size[b]
        overlap = needed_overlap(self.size[a], self.size[b], self.similarity)
        room = np.minimum(self.size[a] - self.place[a], self.size[b] - self.place[b])
        match = (room >= overlap) & (~across | (self.chunk[a] != self.chunk[b])) & self.open[b]
        left = np.flatnonzero(match)
        a, b = a[left], b[left]
        differ = np.bitwise_count(self.sketch_a[a] ^ self.sketch_a[b]).astype(np.int64) + np.bitwise_count(self.sketch_b[a] ^ self.sketch_b[b])
        match[left] = differ <= (sizes - 2 * overlap)[left]
        return match

    def propose(self, sizes: np.ndarray, across: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a later and an earlier member that may be similar, and whether the later one has more.

        Each member gets its ``most`` earliest candidates of its entry.
        """
        starts, small = starts_of(sizes), sizes <= PAIRWISE
        later, earlier = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        rows = positions(starts[small], sizes[small])
        room, apart = np.repeat((starts + sizes)[small], sizes[small]) - rows, np.repeat(across[small], sizes[small])
        for step in range(1, int(sizes[small].max(initial=0))):
            rows, apart, room = rows[room > step], apart[room > step], room[room > step]
            hit = self.may_match(rows, rows + step, apart)
            earlier.append(rows[hit])
            later.append(rows[hit] + step)
        for start, end, apart in zip(starts[~small], (starts + sizes)[~small], across[~small]):
            found, waiting, t = np.zeros(end - start, np.int64), np.arange(start, end)[self.open[start:end]], start
            while len(waiting := waiting[(waiting > t) & (found[waiting - start] <= most)]):
                heads = np.arange(t, min(end, t + max(1, STEP_PAIRS // len(waiting))))
                a, b = np.repeat(heads, len(waiting)), np.tile(waiting, len(heads))
                hit = (a < b) & self.may_match(a, b, apart)
                earlier.append(a[hit])
                later.append(b[hit])
                found += np.bincount(b[hit] - start, minlength=end - start)
                t = heads[-1] + 1
        later, earlier = np.concatenate(later), np.concatenate(earlier)
        order = np.lexsort((earlier, later))
        later, earlier = later[order], earlier[order]
        _, first, count = np.unique(later, return_index=True, return_counts=True)
        early = np.arange(len(later)) - np.repeat(first, count) < most
        return later[early], earlier[early], np.repeat(count > most, count)[early]


def chunks_of(words: np.ndarray) -> np.ndarray:
    """Into how many chunks the members of each word are dealt; its class bounds the count of a word."""
    return np.ceil(2.0 ** ((words >> WORD_BITS) / 6) / CHUNK).astype(np.int64)


def chunk_of(ranks: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    return (mix(ranks.view(np.uint64)) % chunks.view(np.uint64)).astype(np.int64)


def word_slots(words: np.ndarray) -> np.ndarray:
    return words >> WORD_BITS - COUNT_BITS & (1 << COUNT_BITS) - 1


def index_members(sets: pa.RecordBatch, asked: np.ndarray) -> np.ndarray:
    """The members that these sets are in the index: one for each prefix word, or for each pair of chunks of a frequent one.

    Only words in a slot that is ``asked`` for are indexed.
    """
    column = lambda name: sets.column(name).to_numpy(zero_copy_only=False)
    lengths = sets.column("prefix").value_lengths().to_numpy().astype(np.int64)
    words, of = sets.column("prefix").flatten().to_numpy(), np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(words)) - starts_of(lengths)[of]
    # Words seen once are in no other line.
    chosen = np.flatnonzero((words >> WORD_BITS > 0) & asked[word_slots(words)])
    words, of, place = words[chosen], of[chosen], place[chosen]
    chunks = chunks_of(words)
    copies = np.repeat(np.arange(len(words)), chunks)
    own, other = chunk_of(column("rank")[of], chunks)[copies], np.arange(len(copies)) - starts_of(chunks)[copies]
    members = np.empty(len(copies), MEMBER)
    members["word"], members["place"] = words[copies], place[copies]
    members["low"], members["high"] = np.minimum(own, other), np.maximum(own, other)
    for name in ("rank", "size", "open"):
        members[name] = column(name)[of][copies]
    for name in ("sketch_a", "sketch_b"):
        members[name] = column(name).view(np.uint64)[of][copies]
    return members


def propose_pairs(sets: DataFrame, asked: np.ndarray, parts: int, similarity: float, most: int) -> DataFrame:
    """Pairs of sets ``later`` and ``earlier``, by rank, that share a prefix word and may be similar.

    Only ``open`` sets are looked at as the later one.  The index is dealt by
    word into ``parts`` of about equal size, and a part is compared at a time.
    """
    # Smaller sets are similar to equal ones only.
    sets = (sets.where(F.col("size") >= 1 / (1 / similarity - 1) - 1e-9)
            .select("rank", "open", "size", "sketch_a", "sketch_b", "prefix"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = index_members(batch, asked)
            entry = mix(members["word"].astype(np.uint64)) + members["low"].astype(np.uint64)
            yield packed((mix(mix(entry) + members["high"].astype(np.uint64)) % np.uint64(parts)).astype(np.int64), members)

    def propose(part: pa.Table) -> pa.Table:
        members = np.frombuffer(b"".join(part["records"].to_pylist()), MEMBER)
        members = ordered(members, np.lexsort([members[name].copy() for name in ("rank", "high", "low", "word")]))
        changes = np.logical_or.reduce([np.diff(members[name]) != 0 for name in ("word", "low", "high")])
        starts = np.flatnonzero(np.append(True, changes))
        across = (members["low"] != members["high"])[starts]
        sizes, members = np.diff(np.append(starts, len(members))), Members(members, similarity)
        later, earlier, more = members.propose(sizes, across, most)
        return pa.table({"later": members.rank[later], "earlier": members.rank[earlier], "more": more})

    return (sets.mapInArrow(deal, PACKED).groupBy("part").applyInArrow(propose, "later long, earlier long, more boolean")
            .groupBy("later", "earlier").agg(F.max("more").alias("more")))


def verify_pairs(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """Add ``similar`` to pairs, from the whole word sets of their lines.

    Bitmaps of fixed size tell which texts and which of their lines are
    needed; lines that they name by chance are dropped by the join.
    """
    slot = lambda name: F.shiftrightunsigned(F.col(name), 64 - COUNT_BITS)

    def bitmap(*names: str) -> np.ndarray:
        used = pairs.select(F.explode(F.array(*map(slot, names))).alias("slot")).distinct().toArrow()
        marked = np.zeros(1 << COUNT_BITS, bool)
        marked[used["slot"].to_numpy()] = True
        return marked

    needed, needed_docs = bitmap("later", "earlier"), bitmap("later_doc", "earlier_doc")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy().view(np.uint64) >> np.uint64(64 - COUNT_BITS)
            texts = batch.column("text").filter(pa.array(needed_docs[docs]))
            if not len(texts):
                continue
            hashes, counts, _, _ = hashed_lines(texts)
            words, sizes = line_sets(hashes, counts, rarity)
            if not len(sizes):
                continue
            whole = np.add.reduceat(mix(words), starts_of(sizes))
            chosen = np.flatnonzero(needed[whole >> np.uint64(64 - COUNT_BITS)])
            chosen = chosen[np.unique(whole[chosen], return_index=True)[1]]
            offsets = np.concatenate([[0], np.cumsum(sizes[chosen])]).astype(np.int32)
            values = words[positions(starts_of(sizes)[chosen], sizes[chosen])].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(whole[chosen].view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["set", "words"])

    sets = texts.select("doc", "text").mapInArrow(whole_sets, "set long, words array<long>").groupBy("set").agg(F.max("words").alias("words"))
    sets = materialize(sets, "line-words")
    shared = F.size(F.array_intersect("a", "b"))
    return (pairs.join(sets.select(F.col("set").alias("later"), F.col("words").alias("a")), "later")
            .join(sets.select(F.col("set").alias("earlier"), F.col("words").alias("b")), "earlier")
            .select("later", "earlier", "more", (shared >= similarity * (F.size("a") + F.size("b") - shared) - 1e-9).alias("similar")))


def similar_to_earlier(sets: DataFrame, texts: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """The sets (``set``) that are similar to a set that appears earlier."""
    found, indexed, asked = [], sets.withColumn("open", F.lit(True)), np.ones(1 << COUNT_BITS, bool)
    prefixes = sets.agg(F.sum(F.col("size") * (1 - similarity) + 1)).first()[0] or 0
    parts = int(prefixes // GATHERED) + 1
    for most in PROPOSED:
        ranked = propose_pairs(indexed, asked, parts, similarity, most)
        for end in ("later", "earlier"):
            ranked = ranked.join(sets.select(F.col("rank").alias(end), F.col("set").alias(f"{end}_set"), F.col("doc").alias(f"{end}_doc")), end)
        pairs = materialize(ranked.select(F.col("later_set").alias("later"), F.col("earlier_set").alias("earlier"), "more",
                                          "later_doc", "earlier_doc"), "line-pairs")
        checked = materialize(verify_pairs(pairs, texts, rarity, similarity), "line-checks")
        each = checked.groupBy(F.col("later").alias("set")).agg(F.max("similar").alias("similar"), F.max("more").alias("more"))
        found.append(each.where("similar").select("set"))
        undecided = each.where("not similar and more").select("set", F.lit(True).alias("open"))
        if undecided.isEmpty():
            break
        indexed = sets.join(undecided, "set", "left").withColumn("open", F.coalesce("open", F.lit(False)))
        # An index entry without an undecided set has nothing more to propose.
        words = sets.join(undecided, "set").select(F.explode("prefix").alias("word"))
        slot = F.shiftright("word", WORD_BITS - COUNT_BITS).bitwiseAND((1 << COUNT_BITS) - 1)
        asked = np.zeros(1 << COUNT_BITS, bool)
        asked[words.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    return reduce(DataFrame.unionAll, found)


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, similarity: float = 0.8) -> DataFrame:
    """Lines to remove: ``doc`` (see :func:`document_key`) and the sorted ``lines`` of it, counted from zero."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), document_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    rarity = count_words(texts)
    lines = materialize(index_lines(texts, rarity, similarity, docs.schema[id_col].dataType.simpleString()), "lines")
    place = F.struct("id", "doc", "line")
    sets = materialize(lines.groupBy("set").agg(F.min(F.struct("id", "doc", "line", "size", "prefix", "sketch_a", "sketch_b")).alias("first"), F.count(F.lit(1)).alias("n"))
                       .select("set", "n", "first.*").orderBy("id", "doc", "line").withColumn("rank", F.monotonically_increasing_id()), "line-sets")
    similar = similar_to_earlier(sets, texts, rarity, similarity).withColumn("similar", F.lit(True))
    doubtful = (sets.join(similar, "set", "left").where((F.col("n") > 1) | F.col("similar"))
                .select("set", F.when(F.col("similar").isNull(), place).alias("kept")))
    return (lines.select("set", "doc", "line", place.alias("place")).join(doubtful, "set")
            .where(~F.col("place").eqNullSafe(F.col("kept")))
            .groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("lines")))


def document_key(id_col: str, text_col: str) -> Column:
    """Identifies a document by id and text, so rows that agree in both are treated alike."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def drop_repeated_lines(docs: DataFrame, id_col: str, text_col: str, similarity: float = 0.8) -> DataFrame:
    """Return ``docs`` with near-duplicate lines taken out of the text, and ``n_removed_lines``.

    Lines without a word stay, and so do null and empty texts and all rows and
    other columns, whatever their names.  Of equal or similar lines the earliest stays.
    """
    # The documents travel as one column, so no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), document_key(id_col, text_col).alias("doc"))
    joined = rows.join(repeated_lines(docs, id_col, text_col, similarity), "doc", "left")
    old = F.col("row")[text_col]
    left = F.array_join(F.filter(F.split(old, "\n"), lambda line, i: ~F.array_contains("lines", i)), "\n")
    text = F.when(F.col("lines").isNull(), old).otherwise(left)
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns],
                         F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_removed_lines"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are similar to an earlier line of the table."""
    found = drop_repeated_lines(read_texts(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_removed_lines", "text")
