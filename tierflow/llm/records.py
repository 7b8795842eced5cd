"""Token ids as length-delimited binary records with checksums and an offset index.

A record file is a run of frames.  Each frame holds the payload's length (8
bytes), the masked CRC-32C of those 8 bytes (4), the payload, and the masked
CRC-32C of the payload (4), all little-endian.  Readers of this common format
can open the files as they are.  A payload is one sequence of token ids as
unsigned integers of two bytes, or four if the vocabulary needs them.

The index is a separate table with the file, offset and length of every
record, so a training job can read sequences in any order.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Buffer, Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tierflow.llm.ragged import PieceCache, gather, kept_in_worker, starts_of
from tierflow.llm.storage import bound_batches, read_texts
from tierflow.session import run_folder

POLYNOMIAL = 0x82F63B78  # CRC-32C, reflected
MASK_DELTA = 0xA282EAD8
BLOCK = 256
ZEROS = bytes(BLOCK)
HEAD, TAIL = 12, 4
READ_BYTES = 16 << 20
#: Runs of letters or signs that the tokenizer gets in one call.
RUNS_TOGETHER = 200
#: Words of ASCII signs and composed Latin letters, whose lower case needs no context.
PLAIN = re.compile(r"[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch


class Crc32c:
    """CRC-32C of many byte strings at once.

    Strings are cut into blocks, all blocks advance together two bytes at a
    time, and the blocks of a string are then chained, which works because
    the checksum is linear.
    """

    def __init__(self):
        table = np.arange(1 << 16, dtype=np.uint32)
        for _ in range(16):
            table = (table >> 1) ^ np.where(table & 1, np.uint32(POLYNOMIAL), np.uint32(0))
        self.table = table
        zeros = np.zeros((BLOCK // 2, 1024), np.uint16)
        bytes_at = np.arange(256, dtype=np.uint32) << np.array([[0], [8], [16], [24]], np.uint32)
        self.carry = self._advance(bytes_at.ravel(), zeros).reshape(4, 256)
        state = 0xFFFFFFFF
        for _ in range(32):
            state = ((state ^ POLYNOMIAL) << 1 | 1) if state >> 31 else state << 1
        # Four bytes that bring the checksum from zero to its usual start value.
        self.opening = state.to_bytes(4, "little")

    def _advance(self, state: np.ndarray, columns: np.ndarray) -> np.ndarray:
        for column in columns:
            state = state ^ column
            state = self.table[state & 0xFFFF] ^ (state >> 16)
        return state

    def masked(self, strings: Sequence[Buffer]) -> np.ndarray:
        """The masked checksum of each string."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        blocks = (lengths + len(self.opening) + BLOCK - 1) // BLOCK
        gaps = blocks * BLOCK - lengths - len(self.opening)
        padded = b"".join(chain.from_iterable((ZEROS[:gap], self.opening, s) for gap, s in zip(gaps.tolist(), strings)))
        columns = np.ascontiguousarray(np.frombuffer(padded, "<u2").reshape(-1, BLOCK // 2).T)
        sums = self._advance(np.zeros(columns.shape[1], np.uint32), columns)
        first, state = starts_of(blocks), np.zeros(len(lengths), np.uint32)
        for k in range(int(blocks.max(initial=0))):
            open_rows = np.flatnonzero(blocks > k)
            s = state[open_rows]
            carried = self.carry[0][s & 255] ^ self.carry[1][s >> 8 & 255] ^ self.carry[2][s >> 16 & 255] ^ self.carry[3][s >> 24]
            state[open_rows] = carried ^ sums[first[open_rows] + k]
        crc = ~state
        return ((crc >> 15) | (crc << 17)) + np.uint32(MASK_DELTA)


def frame(payloads: Sequence[Buffer], crc: Crc32c) -> bytes:
    """The frames of the payloads, one after another."""
    sizes = [len(p).to_bytes(8, "little") for p in payloads]
    checks = zip(crc.masked(sizes).astype("<u4"), crc.masked(payloads).astype("<u4"))
    return b"".join(chain.from_iterable((n, a.tobytes(), p, b.tobytes()) for n, p, (a, b) in zip(sizes, payloads, checks)))


def unframe(data: bytes, lengths: Sequence[int], crc: Crc32c) -> list[bytes]:
    """The payloads of whole frames with these payload lengths; raises if the bytes are damaged."""
    payloads, at = [], 0
    for n in lengths:
        payloads.append(data[at + HEAD : at + HEAD + n])
        at += HEAD + n + TAIL
    if frame(payloads, crc) != data:
        raise ValueError("a record's length or checksum does not match")
    return payloads


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder and the path in it; runs on the executors."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file://" + uri[len("file:"):]
    return pa.fs.FileSystem.from_uri(uri)


def piecewise_encoder(tokenizer_json: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encode texts piece by piece with a tokenizer that drops white space and letter case.

    White space always ends a token there, so the ids of a text are those of
    its pieces in order.  Plain pieces are cut further, into the runs that the
    tokenizer itself keeps apart, so each distinct run is encoded only once.
    The runs are lower-cased and split already, so they skip the tokenizer's
    own steps for that; the mark that it puts on a run's last token tells them
    apart again.
    """
    tokenizer, parts = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
    has_added = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or r"(?!)").search
    as_bytes = [{"type": "WhitespaceSplit"}, *parts["pre_tokenizer"]["pretokenizers"][1:]]
    split_tokenizer = Tokenizer.from_str(json.dumps(parts | {
        "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": as_bytes}}))
    vocabulary, mark = parts["model"]["vocab"], parts["model"].get("end_of_word_suffix") or ""
    ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_run[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
    runs = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+").findall

    def encode_runs(fresh: list[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of runs, many in one call, and of whole pieces (kept apart by a tuple), one by one."""
        whole = [i for i, run in enumerate(fresh) if isinstance(run, tuple)]
        plain = [run for run in fresh if isinstance(run, str)]
        together = [" ".join(plain[at : at + RUNS_TOGETHER]) for at in range(0, len(plain), RUNS_TOGETHER)]
        found = split_tokenizer.encode_batch_fast(together, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int32)
        counts = np.diff(np.flatnonzero(ends_run[ids]), prepend=-1)
        if len(counts) != len(plain):
            raise ValueError("the tokenizer does not mark the last token of every run")
        if whole:
            found = [e.ids for e in tokenizer.encode_batch_fast([fresh[i][0] for i in whole], add_special_tokens=False)]
            own = np.fromiter(map(len, found), np.int64, len(found))
            ids, counts = np.concatenate([ids, np.fromiter(chain.from_iterable(found), np.int32, own.sum())]), np.concatenate([counts, own])
            place = np.empty(len(fresh), np.int64)
            place[np.setdiff1d(np.arange(len(fresh)), whole)] = np.arange(len(plain))
            place[whole] = np.arange(len(plain), len(fresh))
            ids, counts = gather(ids, counts, place, np.ones(len(fresh), np.int64))
        return ids, counts

    known_runs = PieceCache(encode_runs)

    def cut(fresh: list[bytes]) -> list[list[str | tuple[str]]]:
        """The runs of every piece, or the whole piece if it is not plain."""
        text = b" ".join(fresh).decode()
        any_added = has_added(text)
        return [runs(lower) if (piece.isascii() and piece.isprintable() or PLAIN(piece)) and not (any_added and has_added(piece)) else [(piece,)]
                for piece, lower in zip(text.split(" "), text.lower().split(" "))]

    pieces = PieceCache(lambda fresh: known_runs.encode(cut(fresh)))
    return lambda texts: pieces.encode([t.encode().split() for t in texts])


def write_records(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, end_id: int, folder: str) -> DataFrame:
    """Write every text as one record, in ascending id order, and return the index.

    The index has ``id``, ``file``, ``offset``, ``payload_bytes``,
    ``n_tokens`` and ``start``, the number of ids before the record in the
    whole dataset.  Null texts count as empty and hold the end id alone; null
    ids come first; rows with equal ids follow each other.  A task writes its
    file under a name of its own and then renames it, so a repeated task
    leaves one whole file.
    """
    bound_batches(docs.sparkSession)
    width = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}.records"
        own = f"{root}/.{name}.{uuid.uuid4().hex}"
        encode = kept_in_worker(("pieces", tokenizer_json), lambda: piecewise_encoder(tokenizer_json))
        crc, offset, start = Crc32c(), 0, 0
        with system.open_output_stream(own) as out:
            for batch in batches:
                ids, counts = encode([t or "" for t in batch.column("text").to_pylist()])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts += 1
                lengths = counts * np.dtype(width).itemsize
                data, ends = memoryview(ids.astype(width).tobytes()), np.cumsum(lengths).tolist()
                out.write(frame([data[a:b] for a, b in zip([0, *ends], ends)], crc))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([part] * len(counts), pa.int32()), pa.array([name] * len(counts)),
                     pa.array(offset + starts_of(lengths + HEAD + TAIL)), pa.array(lengths), pa.array(counts), pa.array(start + starts_of(counts))],
                    ["id", "part", "file", "offset", "payload_bytes", "n_tokens", "start_in_file"])
                offset += int((lengths + HEAD + TAIL).sum())
                start += int(counts.sum())
        system.move(own, f"{root}/{name}")

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    (texts.orderBy("id", F.xxhash64("text"))
     .mapInArrow(write, f"id {id_type}, part int, file string, offset long, payload_bytes long, n_tokens long, start_in_file long")
     .write.parquet(f"{folder}/index"))
    index = docs.sparkSession.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per file.
    before = files.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(F.broadcast(before), "part").select(
        "id", "file", "offset", "payload_bytes", "n_tokens", (F.col("before") + F.col("start_in_file")).alias("start"))


def read_records(index: DataFrame, folder: str, widen: bool = False) -> DataFrame:
    """Read the records that ``index`` lists and add ``payload``, after checking every checksum.

    Neighbouring records are read together, up to a bounded number of bytes.
    With ``widen``, ids come as four bytes each, however they are stored.
    """
    columns = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keeping the checksum tables lets go of the word caches of the tasks that wrote.
        (system, root), crc = open_folder(folder), kept_in_worker("crc", Crc32c)
        for batch in batches:
            files, offsets = batch.column("file").to_numpy(zero_copy_only=False), batch.column("offset").to_numpy()
            lengths = batch.column("payload_bytes").to_numpy()
            ends = offsets + lengths + HEAD + TAIL
            at = 0
            while at < len(files):
                to = at + 1
                while to < len(files) and files[to] == files[at] and offsets[to] == ends[to - 1] and ends[to] - offsets[at] <= READ_BYTES:
                    to += 1
                with system.open_input_file(f"{root}/{files[at]}") as file:
                    data = file.read_at(int(ends[to - 1] - offsets[at]), int(offsets[at]))
                payloads = unframe(data, lengths[at:to].tolist(), crc)
                if widen and lengths[at] == 2 * batch.column("n_tokens")[at].as_py():
                    payloads = [np.frombuffer(p, "<u2").astype("<u4").tobytes() for p in payloads]
                binary = pa.array(payloads, pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, binary], [*columns, "payload"])
                at = to

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{schema}, payload binary")


def document_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of every document as records, read them back, and return their places and checksums."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    target = run_folder(spark, "token-records")
    index = write_records(read_texts(spark, folder, "documents"), "doc_id", "text", tokenizer, 1, target)

    return read_records(index, target, widen=True).select(
        F.col("id").alias("doc_id"), "start", (F.length("payload") / 4).cast("long").alias("n_tokens"),
        F.crc32("payload").alias("ids_crc32"))
