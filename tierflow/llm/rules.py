"""Quality rules over words, repeated passages and lines that recur across a host.

Word and repetition counts come from each text alone.  The cross-document
rule hashes normalised lines, counts the distinct documents of a host that
hold each line, and removes lines in more than ``max_docs`` of them as
boilerplate.  A document is depleted if that removes more than ``max_share``
of its characters.  Copies of one text count as one document, so
being copied does not make a text boilerplate.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.storage import materialize, read_texts

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
#: The frequent lines (8 bytes each) are sent to every executor if there are no more than this, in all and for one host.
FEW_LINES, FEW_PER_HOST = 100_000, 5_000


def window_hashes(words: Column) -> Column:
    """A hash of every three-word window, in order."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))


def sorted_repeats(windows: Column) -> Column:
    """The places of all windows, equal windows side by side; null if no window occurs twice.

    Each window's hash, rounded down to a multiple of the number of windows,
    and its place are packed in one long, which a plain sort puts in order.
    """
    n = F.size(windows)
    packed = F.transform(windows, lambda h, i: F.shiftright(h, 1) - F.pmod(F.shiftright(h, 1), n) + i)
    places = F.transform(F.sort_array(packed), lambda p: F.pmod(p, n).cast("int"))
    return F.when(F.size(F.array_distinct(windows)) < n, places)


def repeated_words(windows: Column, places: Column) -> Column:
    """How many words lie in windows that occur twice or more.

    Neighbours in ``places`` are compared by their full hashes.
    """
    pairs = F.zip_with(places, F.slice(places, 2, F.size(places)),
                       lambda a, b: F.when(F.get(windows, a) == F.get(windows, b), F.array(a, a + 1, a + 2, b, b + 1, b + 2)))
    held = F.array_distinct(F.flatten(F.filter(pairs, lambda pair: pair.isNotNull())))
    return F.when(places.isNull(), 0).otherwise(F.size(held))


def normalised(line: Column) -> Column:
    """Lower case, without white space at the ends."""
    return F.lower(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def line_hash(line: Column) -> Column:
    return F.xxhash64(normalised(line))


def without_lines(text: Column, removed: Column) -> Column:
    """The text without the lines whose hashes are in ``removed``; unchanged if that is null or empty."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed, line_hash(line)))
    return F.when(F.size(removed) > 0, F.array_join(left, "\n")).otherwise(text)


def measure_texts(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document: id, host, text, a hash of the text, and the counts of its own rules.

    Null texts count as empty.  ``lines`` holds the hashes of the distinct
    normalised lines with a word.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    split = texts.select(
        "*", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("full_lines"))
    split = split.withColumn("windows", window_hashes(F.col("words")))
    split = split.withColumn("places", sorted_repeats(F.col("windows")))
    return split.select(
        "id", "host", "text", F.xxhash64("text").alias("text_hash"), F.length("text").alias("n_chars"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows"), F.col("places")).cast("long").alias("n_repeat_words"),
        F.array_distinct(F.transform("full_lines", line_hash)).alias("lines"))


def frequent_lines(measured: DataFrame, max_docs: int) -> DataFrame:
    """Lines (``host``, ``line``) that more than ``max_docs`` different texts of a host hold."""
    lines = measured.select("host", "text_hash", F.explode("lines").alias("line"))
    return (lines.groupBy("host", "line").agg(F.countDistinct("text_hash").alias("n_docs"))
            .where(F.col("n_docs") > max_docs).select("host", "line"))


def with_removed_lines(measured: DataFrame, lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add ``removed``: the frequent lines that each text holds; null or empty if it holds none.

    A few frequent lines are sent to the texts, which then stay where they are.
    Many would not fit into memory everywhere, or take long to compare with
    each text, so both are shuffled to meet.
    """
    per_host = frequent.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total, longest = per_host.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("n"), F.lit(0))).first()
    if total <= FEW_LINES and longest <= FEW_PER_HOST:
        by_host = frequent.groupBy(F.col("host").alias("of")).agg(F.collect_set("line").alias("common"))
        return (measured.join(F.broadcast(by_host), F.col("host").eqNullSafe(F.col("of")), "left")
                .withColumn("removed", F.array_intersect("common", "lines")))
    common = frequent.select(F.col("host").alias("of"), F.col("line").alias("common"))
    held = lines.select("host", "text_hash", F.explode("lines").alias("line")).join(
        common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
    # Copies of a text within a host hold the same lines, so one list serves all of them.
    removed = held.groupBy(F.col("host").alias("of"), F.col("text_hash").alias("text_of")).agg(F.collect_set("line").alias("removed"))
    return measured.drop("lines").join(
        removed, F.col("host").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("text_of")), "left")


def judge_documents(docs: DataFrame, id_col: str, text_col: str, host_col: str, min_words: int = 50,
                    max_repeated_pct: int = 50, max_docs: int = 20, max_share: float = 0.5) -> DataFrame:
    """Return the counts of every document, ``base_failed``, ``boilerplate_share``, ``kept`` and the ``text`` without boilerplate.

    The counts are those of the whole text.  Rows without a host form one
    host.  Repeated rows each get a row.  A text without words fails the base
    rules and has a share of zero.
    """
    measured = measure_texts(docs, id_col, text_col, host_col)
    lines = materialize(measured.select("host", "text_hash", "lines"), "text-lines")
    frequent = materialize(frequent_lines(lines, max_docs), "frequent-lines")
    joined = with_removed_lines(measured, lines, frequent)
    left = joined.withColumn("text", without_lines(F.col("text"), F.col("removed")))
    share = (F.col("n_chars") - F.length("text")) / F.greatest("n_chars", F.lit(1))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    return left.select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & (share <= max_share)).alias("kept"),
                       share.alias("boilerplate_share"), "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own counts and take out the lines it shares with many others of its source."""
    judged = judge_documents(read_texts(spark, folder, "documents"), "doc_id", "text", "source")
    return judged.withColumnRenamed("id", "doc_id")
