"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

A batch of texts is split into words, and each distinct word is encoded once.
The symbols of all new words lie in one flat array.  In every round a binary
search over the sorted keys of all mergeable pairs gives each pair of
neighbouring symbols its rank; each word then merges its pairs of the lowest
rank, and words without a mergeable pair are done.  Decoding looks up the
bytes of each id.

The vocabulary is read from a tokenizer file in JSON form with a byte-level
pre-tokenizer.  Strings of its added tokens become their ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.ragged import Numbered, PieceCache, gather, kept_in_worker, positions, starts_of
from tierflow.llm.storage import read_texts

#: How a text is split into words: contractions, letters, digits, other signs, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
NEVER = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    stand_ins = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(stand_ins)) for b in range(256)]


class MergeTable:
    """A byte-level BPE vocabulary as arrays."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.byte_ids = np.array([vocab[c] for c in byte_characters()])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        tokens = [b""] * self.size
        for token, number in vocab.items():
            tokens[number] = bytes(map(byte_of.get, token)) if token not in self.added else b""
        for token, number in self.added.items():
            tokens[number] = token.encode()
        self.lengths = np.array(list(map(len, tokens)))
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words, one word after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            pairs = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], NEVER), NEVER)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            open_words = lowest != NEVER
            done_symbols.append(symbols[~open_words])
            done_words.append(word[~open_words])
            merge = np.flatnonzero((rank == lowest) & open_words)
            merge = merge[_alternate(merge)]
            symbols[merge] = self.merged[at[merge]]
            keep = open_words
            keep[merge + 1] = False
            symbols, word = symbols[keep], word[keep]
        word = np.concatenate([*done_words, np.empty(0, np.int64)])
        order = np.argsort(word, kind="stable")
        return np.concatenate([*done_symbols, np.empty(0, np.int64)])[order], np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        return self.bytes[positions(starts_of(self.lengths)[ids], lengths)].tobytes()


def _alternate(places: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, as in ``aaaa``, the first, third and so on."""
    if not len(places):
        return np.empty(0, bool)
    first = np.append(True, np.diff(places) != 1)
    run_start = np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
    return (np.arange(len(places)) - run_start) % 2 == 0


class Encoder:
    """Encodes batches of texts; a piece of text seen before costs one lookup.

    A text is cut before every space into pieces of one or a few words.  The
    word rule gives the same words within a piece as within the text, unless
    white space stands on both sides of the cut or ends the text after it;
    such texts are one piece.
    """

    def __init__(self, table: MergeTable):
        self.table = table
        self.words_of = regex.compile(SPLIT).findall
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(table.added, key=len, reverse=True))) + ")")
        self.ambiguous = re.compile(r" (?<=\s )(?:\s|\Z)").search
        self.pieces = PieceCache(self._encode_pieces)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts, one text after another, and the number of ids of each."""
        return self.pieces.encode([self._cut(text) for text in texts])

    def _cut(self, text: str) -> list[str]:
        if self.ambiguous(text) or any(token in text for token in self.table.added):
            return [text]
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]

    def _words(self, piece: str) -> list:
        if piece[:1] == " " and piece[1:].isalpha():
            return [piece]
        if not any(token in piece for token in self.table.added):
            return self.words_of(piece)
        parts = self.added.split(piece)
        return [word for i, part in enumerate(parts) for word in ([(part,)] if i % 2 else self.words_of(part))]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, found = Numbered(), list(map(self._words, pieces))
        counts = np.fromiter(map(len, found), np.int64, len(found))
        numbers = np.fromiter(map(words.__getitem__, chain.from_iterable(found)), np.int64, counts.sum())
        # An added token is kept apart from words by its tuple, and has one id.
        special = [i for i, w in enumerate(words.keys_seen) if isinstance(w, tuple)]
        ids, lengths = self.table.encode_words([b"" if isinstance(w, tuple) else w.encode() for w in words.keys_seen])
        ids = np.insert(ids, starts_of(lengths)[special], [self.table.added[words.keys_seen[i][0]] for i in special])
        lengths[special] = 1
        return gather(ids, lengths, numbers, counts)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, which executors receive with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_text(text: Column, tokenizer_json: str) -> Column:
    """The token ids of a text as an array of ints; null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = kept_in_worker(("bpe", tokenizer_json), lambda: Encoder(MergeTable(tokenizer_json)))
        for texts in batches:
            ids, lengths = encoder.encode([t or "" for t in texts])
            yield pd.Series(np.split(ids, np.cumsum(lengths)[:-1]) if len(texts) else [], dtype=object)

    return encode(text)


def decode_ids(ids: Column, tokenizer_json: str) -> Column:
    """The text of an array of token ids, special tokens included; bytes that form no character become U+FFFD."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = MergeTable(tokenizer_json)
        for rows in batches:
            yield pd.Series([None if r is None else table.decode(r).decode("utf-8", "replace") for r in rows], dtype=object)

    return decode(ids)


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = read_texts(spark, folder, "documents").select("doc_id", encode_text(F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))
