"""Language identification with unigram piece models summed over all segmentations.

All languages share one fixed public vocabulary of word pieces; each language
has its own probability for every piece.  A word's probability in a language
is the sum over all ways to cut it into pieces, which a forward pass over its
bytes adds up.  A text's score is the sum of its words' log-probabilities.
Piece probabilities are learned from labelled texts as expected counts over
all segmentations, by a forward and a backward pass.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tierflow.llm.ragged import PieceCache, kept_in_worker, starts_of
from tierflow.llm.storage import bound_batches, read_texts

UNKNOWN = "und"
#: Runs without white space that are longer than this in bytes are cut where no piece of the vocabulary crosses.
LONG_WORD = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


class Vocabulary:
    """Word pieces as byte strings, found by the hash of a span of bytes."""

    def __init__(self, pieces: list[bytes]):
        # Every single byte is a piece, so every word has a segmentation.
        pieces = sorted({bytes([b]) for b in range(256)} | {p for p in pieces if p})
        self.sizes = sorted(set(map(len, pieces)))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.size = hashes[order], len(pieces)
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(BASE) + byte + 1) % 2**64
        return value

    def pieces_in(self, prefix: np.ndarray, start: np.ndarray | int, end: np.ndarray | int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Which spans of ``size`` bytes are pieces, and which pieces, from the hashes before ``start`` and ``end``."""
        value = prefix[end] - prefix[start] * np.uint64(pow(int(BASE), size, 1 << 64))
        rows = np.flatnonzero(self.present[value >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, value[rows]), self.size - 1)
        hit = self.hashes[at] == value[rows]
        return rows[hit], at[hit]

    def spans(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Where pieces lie in words of one length: start, end, the words that have one there, and the pieces."""
        n = words.shape[1]
        prefix = np.zeros((n + 1, len(words)), np.uint64)
        for i in range(n):
            prefix[i + 1] = prefix[i] * BASE + words[:, i] + np.uint64(1)
        found = []
        for j in range(1, n + 1):
            for size in reversed(self.sizes):
                if size <= j:
                    rows, pieces = self.pieces_in(prefix, j - size, j, size)
                    if len(rows):
                        found.append((j - size, j, rows, pieces))
        return found

    def cut(self, word: bytes) -> list[bytes]:
        """Cut a long run of bytes wherever no piece crosses.

        Every segmentation has a border there, so the parts' probabilities
        multiply to that of the whole run: nothing is lost.  Scripts without
        spaces fall into parts of a few characters.
        """
        data, prefix = np.frombuffer(word, np.uint8), np.zeros(len(word) + 1, np.uint64)
        # The hash of a run's first bytes is a sum of powers, so all of them come from one running sum.
        powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(len(word), b, np.uint64))) for b in (int(BASE), pow(int(BASE), -1, 1 << 64)))
        prefix[1:] = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * inverses[1:]) * powers[1:]
        crossed = np.zeros(len(word) + 1, np.int64)
        for size in self.sizes[1:]:
            if size <= len(word):
                starts = self.pieces_in(prefix, np.arange(len(word) - size + 1), np.arange(size, len(word) + 1), size)[0]
                crossed[starts + 1] += 1
                crossed[starts + size] -= 1
        borders = [*np.flatnonzero(np.cumsum(crossed)[:-1] == 0).tolist(), len(word)]
        return [word[a:b] for a, b in zip(borders, borders[1:])]

    def words_of(self, text: str) -> list[bytes]:
        """Lower-cased words, each with a leading space; very long ones in parts."""
        words = [b" " + w for w in text.lower().encode().split()]
        if max(map(len, words), default=0) <= LONG_WORD:
            return words
        return [part for w in words for part in (self.cut(w) if len(w) > LONG_WORD else (w,))]


def forward(spans: list[tuple[int, int, np.ndarray, np.ndarray]], chances: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Logarithm of the summed probability of all segmentations up to each byte, by word and language.

    Sums are taken relative to the byte before, so that no run of rare bytes underflows.
    """
    logs = np.zeros((words.shape[1] + 1, len(words), chances.shape[1]))
    for j, ending in groupby(spans, key=lambda span: span[1]):
        total = np.zeros(logs.shape[1:])
        for i, _, rows, pieces in ending:
            total[rows] += np.exp(logs[i, rows] - logs[j - 1, rows]) * chances[pieces]
        logs[j] = logs[j - 1] + np.log(total)
    return logs


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of words of one length: their places and their bytes as rows."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data, starts = np.frombuffer(b"".join(words), np.uint8), starts_of(lengths)
    for n in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == n)
        for part in np.array_split(places, len(places) // 20_000 + 1):
            yield part, data[starts[part][:, None] + np.arange(n)]


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of every word in every language."""
        scores = np.empty((len(words), len(self.languages)))
        for places, rows in by_length(words):
            scores[places] = forward(self.vocabulary.spans(rows), self.chances, rows)[-1]
        return scores


def public_pieces(model_file: str) -> list[bytes]:
    """The pieces of a public SentencePiece vocabulary, with a plain space for the word mark."""
    pieces = SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    return [pieces.id_to_piece(i).replace("▁", " ").lower().encode() for i in plain]


def learn_languages(labelled: DataFrame, text_col: str, lang_col: str, pieces: list[bytes],
                    texts_per_language: int = 1000) -> LanguageModel:
    """Learn piece probabilities from about ``texts_per_language`` labelled texts of each language.

    The texts are chosen by a hash of their content.  Rows without text or
    label are left out.  The model holds one number for each piece and
    language, so its size does not depend on the corpus.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, vocabulary = sorted(counts), Vocabulary(pieces)
    if not languages:
        return LanguageModel([], vocabulary, np.zeros((vocabulary.size, 0)))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / counts[lang]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * F.element_at(shares, F.col("lang")))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps one object: this lets go of the caches of earlier jobs.
        kept_in_worker("learning", dict)
        seen: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                seen.setdefault(lang, Counter()).update(vocabulary.words_of(text))
        for lang, words in seen.items():
            expected = expected_pieces(vocabulary, list(words), np.fromiter(words.values(), float, len(words)))
            used = np.flatnonzero(expected)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(expected[used])], ["lang", "piece", "n"])

    learned = (sample.mapInArrow(expect, "lang string, piece long, n double")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    chances = np.full((vocabulary.size, len(languages)), 0.05)
    chances[learned["piece"], np.searchsorted(languages, learned["lang"])] += learned["n"]
    return LanguageModel(languages, vocabulary, chances / chances.sum(axis=0))


def expected_pieces(vocabulary: Vocabulary, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the counted words if all pieces are equally likely."""
    expected, even = np.zeros(vocabulary.size), np.full((vocabulary.size, 1), 1 / vocabulary.size)
    for places, words_here in by_length(words):
        n, spans = words_here.shape[1], vocabulary.spans(words_here)
        logs, reached = forward(spans, even, words_here)[:, :, 0], np.zeros((n + 1, len(words_here)))
        # How often a piece is expected to end at each byte, shared out among the pieces that can end there.
        reached[n] = counts[places]
        for i, j, rows, pieces in reversed(spans):
            through = reached[j, rows] * np.exp(logs[i, rows] - logs[j, rows]) / vocabulary.size
            reached[i, rows] += through
            expected += np.bincount(pieces, through, vocabulary.size)
    return expected


def predict_language(text: Column, model: LanguageModel) -> Column:
    """The most likely language of a text and its share of the probability, as ``lang_pred`` and ``score``.

    Null texts and texts without a letter are ``und`` with score zero; so is
    every text if the model has learned no language.
    """
    letter = regex.compile(r"\p{L}")
    names, key = np.array([*model.languages, UNKNOWN], object), ("language", id(model), os.urandom(8))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        width = len(model.languages)

        def score_new(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            return model.score_words(words).ravel(), np.full(len(words), width)

        cache = kept_in_worker(key, lambda: PieceCache(score_new, np.float32))
        for texts in batches:
            known = np.array([bool(t) and width > 0 and letter.search(t) is not None for t in texts], bool)
            best, share = np.full(len(texts), width), np.zeros(len(texts))
            if known.any():
                values, lengths = cache.encode([model.vocabulary.words_of(t) for t in texts[known]])
                totals = np.add.reduceat(values.reshape(-1, width), starts_of(lengths) // width, axis=0, dtype=float)
                best[known] = totals.argmax(axis=1)
                share[known] = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": names[best], "score": share})

    # A filter on the result would otherwise make Spark copy the call and score every text twice.
    return predict.asNondeterministic()(text)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that are kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame) -> LanguageModel:
    pieces = public_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return learn_languages(docs.where(~is_held_out(F.col("doc_id"))), "text", "lang", pieces)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model learned from three quarters of them."""
    docs = read_texts(spark, folder, "documents")
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        predict_language(F.col("text"), learn_from_documents(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
