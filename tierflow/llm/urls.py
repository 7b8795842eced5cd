"""URL filtering by host rules and a ratio of character language models.

Rules name a host and a path prefix; the longest one that fits decides.  URLs
that a rule decides also train two Markov models, one of accepted and one of
rejected URLs.  The models predict each byte from up to ``ORDER`` bytes before
it, falling back smoothly to shorter contexts where longer ones are rare.
Where no rule fits, a URL is judged by the difference of its log-likelihoods
under both models divided by its length, against a threshold calibrated on
rule-decided URLs that were kept out of training.

The models are a table of exact counts that grows with the corpus.  URLs are
scored in small groups, and each group fetches the counts of its own byte
sequences by a join, so no process holds a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tierflow.llm.storage import materialize, read_texts

ALLOW, BLOCK = "allow", "block"
ORDER = 5
#: URLs are scored in groups of up to two to this power.
GROUP_BITS = 10
#: How much a shorter context counts against the occurrences of a longer one.
BACK_OFF = 1.0
#: One part in this many of the rule-decided URLs calibrates the threshold instead of training.
CALIBRATION_PARTS = 5


URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, URL_PARTS, 2)


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules ``(verdict, host/path)`` that fits, as a struct of rule and verdict; else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def byte_keys(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the byte sequences that end at each byte of the texts and of the contexts before it, and each text's length.

    Row *k* of the sequences belongs to the last *k + 1* bytes, row *k* of
    the contexts to the *k* bytes before the last.  A key holds the bytes
    themselves and their number, so no two sequences share one.  A text ends
    with a zero byte and is preceded by enough of them to fill every context.
    """
    texts = [t.encode() + b"\0" for t in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"\0" * ORDER + (b"\0" * ORDER).join(texts), np.uint8).astype(np.int64)
    inside = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(texts) + 1) * ORDER, lengths)
    value, keys = np.zeros(len(data), np.int64), [np.zeros(len(data), np.int64)]
    for k in range(1, ORDER + 2):
        # The last k bytes are the k - 1 bytes that ended a byte before, and this byte.
        value = np.concatenate([[0], value[:-1]]) << 8 | data
        keys.append(value | k << 48)
    keys = np.stack(keys)
    return keys[1:, inside], keys[:-1, inside - 1] | 1 << 52, lengths


def count_sequences(decided: DataFrame) -> DataFrame:
    """How often rejected (``bad``) and accepted (``good``) URLs hold each sequence and context, by ``key``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for verdict in (False, True):
                chosen = batch.filter(pa.compute.equal(batch.column("accepted"), verdict)).column("url").to_pylist()
                if chosen:
                    ending, before, _ = byte_keys(chosen)
                    for row in (*ending, *before):
                        keys, n = np.unique(row, return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n * (not verdict)), pa.array(n * verdict)], ["key", "bad", "good"])

    rows = decided.select("url", (F.col("verdict") == ALLOW).alias("accepted"))
    return (rows.mapInArrow(count, "key long, bad long, good long")
            .groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))


def score_texts(texts: Sequence[str], keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood as an accepted URL less that as a rejected one, per byte.

    ``counts`` has a row for rejected and one for accepted URLs; keys that are missing have not been seen.
    """
    keys, first = np.unique(keys, return_index=True)
    keys, counts = np.append(keys, np.iinfo(np.int64).max), np.append(counts[:, first], np.zeros((2, 1)), axis=1)

    def seen(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        return np.where(keys[at] == wanted, counts[:, at], 0.0)

    ending, before, lengths = byte_keys(texts)
    chance = np.full((2, ending.shape[1]), 1 / 256)
    for k in range(ORDER + 1):
        chance = (seen(ending[k]) + BACK_OFF * chance) / (seen(before[k]) + BACK_OFF)
    gain = np.log(chance[1]) - np.log(chance[0])
    return np.add.reduceat(gain, np.cumsum(lengths) - lengths) / lengths


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score`` to rows with ``url`` and ``group``, a number that few rows share."""

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pa.compute.unique(batch.column("group")):
                ending, before, _ = byte_keys(batch.filter(pa.compute.equal(batch.column("group"), group)).column("url").to_pylist())
                keys = np.unique(np.concatenate([ending, before]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), group.as_py())), pa.array(keys)], ["group", "key"])

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        counts = np.stack([known["bad"].to_numpy(), known["good"].to_numpy()]).astype(float)
        return rows.append_column("score", pa.array(score_texts(rows["url"].to_pylist(), known["key"].to_numpy(), counts)))

    # Every URL asks for many keys, so this side is far larger than Spark takes it to be: never broadcast it.
    known = urls.select("group", "url").mapInArrow(wanted, "group long, key long").join(counts.hint("merge"), "key")
    schema = StructType([*urls.schema.fields]).add("score", DoubleType())
    return urls.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(score, schema)


def best_threshold(decided: DataFrame) -> float:
    """The score that best tells accepted from rejected URLs; zero without examples of both."""
    # Scores rounded to hundredths leave a bounded number of groups.
    score, accepted = F.round(F.greatest(F.least("score", F.lit(5.0)), F.lit(-5.0)), 2), (F.col("verdict") == ALLOW).cast("int")
    held = (decided.groupBy(score.alias("score")).agg(F.sum(accepted).alias("good"), F.sum(1 - accepted).alias("bad"))
            .orderBy("score").toPandas())
    if not (held["good"].sum() and held["bad"].sum()):
        return 0.0
    # The threshold leaves the smallest sum of both error rates; of equal ones it takes the middle.
    lost = held["good"].cumsum() / held["good"].sum() + 1 - held["bad"].cumsum() / held["bad"].sum()
    best = np.flatnonzero(np.isclose(lost, lost.min()))
    upper = held["score"].iloc[min(best[-1] + 1, len(held) - 1)]
    return float(held["score"].iloc[best[0]] + upper) / 2


def judge_urls(pages: DataFrame, id_col: str, url_col: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Return id, host, path, the rule that fits, the verdict and the models' score for every row.

    The models see the whole URL.  URLs without ``://`` have neither host nor
    path, so no rule fits them; null URLs are judged as an empty string.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(url_col).alias("url"))
    found = parts.withColumn("url", F.coalesce(F.col("url"), F.lit(""))).withColumn("found", match_rule(F.col("host"), F.col("path"), rules))
    judged = materialize(found.select("id", "host", "path", "url", "found.rule", "found.verdict",
                                      F.shiftright(F.monotonically_increasing_id(), GROUP_BITS).alias("group")), "url-rules")
    decided, kept_out = F.col("verdict").isNotNull(), F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_PARTS)) == 0
    scored = materialize(score_urls(judged, count_sequences(judged.where(decided & ~kept_out))), "url-scores")
    by_model = F.when(F.col("score") >= best_threshold(scored.where(decided & kept_out)), ALLOW).otherwise(BLOCK)
    return scored.select("id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")


PAGE_RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge_urls(read_texts(spark, folder, "pages"), "page_id", "url", PAGE_RULES).withColumnRenamed("id", "page_id")
