"""Token counts of documents without encoding the documents.

The words of each text, cut at white space, are counted first.  Every
distinct word of the whole table is then encoded once, and only the number of
its tokens is kept.  Joined back to the word counts of the documents, those
numbers add up to each document's tokens; no list of ids is ever made.

This is exact for every tokenizer that drops white space and joins nothing
across it.  Words that make up a fixed share of all words are few, so their
numbers are sent to every task; the other words meet theirs in a join on the
word, where no key is frequent.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm.storage import bound_batches, materialize, read_texts

#: Every task receives the common words: 16 MB at most, however large the table is.
COMMON_BYTES = 16 << 20
#: A word of up to this many bytes is common if its share of all words pays for that many of the common bytes; a longer one pays for its length.
WORD_BYTES = 32


def word_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``(id, word, n)``: how often each word stands in each text.

    Words are UTF-8 bytes.  Each text also has one row without a word, whose
    ``n`` is the text's size in bytes, so that texts without words stay.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts, rows = [], [], []
            for text in batch.column("text").to_pylist():
                found = Counter((text or b"").split())
                words += [None, *found]
                counts += [len(text or b""), *found.values()]
                rows.append(1 + len(found))
            of = pa.array(np.repeat(np.arange(len(rows)), rows))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(of), pa.array(words, pa.binary()), pa.array(counts, pa.int64())],
                                             ["id", "word", "n"])

    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, f"id {texts.schema['id'].dataType.simpleString()}, word binary, n long")


def word_tokens(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each ``word``, to a table of ``(word, uses)``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            found = tokenizer.encode_batch_fast([w.decode() for w in batch.column("word").to_pylist()], add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(map(len, found)), pa.int64())], ["word", "uses", "n_tokens"])

    return words.select("word", "uses").mapInArrow(encode, "word binary, uses long, n_tokens long")


def count_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str) -> DataFrame:
    """Return ``(id, n_bytes, n_tokens)``, one row per id.

    Null and empty texts have no bytes and no tokens.  Texts under one id,
    the null id included, count together.  Other columns play no part.
    """
    counts = word_counts(docs, id_col, text_col)
    words = counts.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("uses"))
    words = materialize(word_tokens(words, tokenizer_json), "word-tokens")
    uses = float(words.agg(F.sum("uses")).first()[0] or 1)
    is_common = F.col("uses") / uses * COMMON_BYTES >= F.greatest(F.length("word"), F.lit(WORD_BYTES))
    common = F.broadcast(words.where(is_common).select("word", "n_tokens"))
    sized = counts.where(F.col("word").isNull()).select("id", F.col("n").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"))
    weighed = ("id", F.lit(0).cast("long").alias("n_bytes"), (F.col("n") * F.col("n_tokens")).alias("n_tokens"))
    rare = counts.join(common, "word", "left_anti").join(words.where(~is_common), "word")
    parts = sized.unionAll(counts.join(common, "word").select(*weighed)).unionAll(rare.select(*weighed))
    return parts.groupBy("id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    counted = count_tokens(read_texts(spark, folder, "documents"), "doc_id", "text", tokenizer)
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))
