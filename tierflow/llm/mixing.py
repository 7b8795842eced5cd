"""Mixing sources to target weights by capped water-filling.

Each source gets a share of the wanted total in proportion to its weight, but
no more than ``max_epochs`` times its own size.  What the capped sources
cannot take is shared again among the others by weight, until none is above
its cap.  A source then takes its documents as often as its target allows:
whole repetitions of all of them, and a seeded sample of them once more for
the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierflow.llm.storage import materialize, read_texts

WORD = r"[^\x20\x09-\x0D]+"
#: A document's draw has two digits of this many bits; a source's sampling threshold is found digit by digit.
DIGIT_BITS = 12
#: How the sources of the documents table are mixed: weights in turn, and the wanted share of all words.
SOURCE_WEIGHTS, TOTAL_SHARE = (5.0, 2.0, 1.0), 1.5


def count_words(text: Column) -> Column:
    """The number of runs without ASCII white space; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(doc_id: Column, size: Column, seed: int = 0) -> Column:
    """A document's place in the sampling order of its source: a seeded hash of its id and size."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 64 - 2 * DIGIT_BITS)


def fill_targets(sources: DataFrame, share: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sources``, a table with ``source_size`` and ``weight``.

    The targets add up to ``share`` times the sum of all sizes, or to less if
    every source with a weight is at its cap.  Sources without size or weight
    get zero.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    live = (F.col("weight") > 0) & (F.col("source_size") > 0)
    wanted = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        # Sources with a cap below the level are full; each pass pours what they leave over on the others.
        full = cap <= F.col("weight") * F.lit(level)
        held, weight = sources.where(live).agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (wanted - (held or 0.0)) / weight if weight else float("inf")
        if raised <= level or not weight:
            level = max(level, raised)
            break
        level = raised
    return sources.withColumn("target", F.when(live, F.least(cap, F.col("weight") * F.lit(level))).otherwise(F.lit(0.0)))


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How each source reaches its target: ``epochs`` whole repetitions and a ``threshold`` for one more.

    ``sized`` has ``source``, ``size`` and ``draw`` for every document.  The
    documents whose draw lies below the threshold add up to the missing part
    of the target, to within half a document or one in ``2 ** 24`` of the
    source.  The threshold is found over totals per digit of the draw, so no
    source is sorted or held in one task.
    """
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    goals = targets.withColumn("epochs", epochs.cast("long"))
    goals = goals.withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size"))
    high, low = F.shiftright("draw", DIGIT_BITS), F.col("draw").bitwiseAND((1 << DIGIT_BITS) - 1)
    first = _crossing(sized.groupBy("source", high.alias("digit")).agg(F.sum("size").alias("total")),
                      goals.select("source", "missing"))
    inner = sized.withColumn("high", high).join(
        first.select(F.col("source").alias("of"), F.col("digit").alias("high"), "left_over"), "high"
    ).where(F.col("source").eqNullSafe(F.col("of")))
    second = _crossing(inner.groupBy("source", low.alias("digit")).agg(F.sum("size").alias("total")),
                       first.select("source", F.col("left_over").alias("missing")))
    nearest = F.when(2 * F.col("left_over") >= F.col("total"), 1).otherwise(0)
    second = second.select(F.col("source").alias("of"), (F.col("digit") + nearest).alias("low"))
    first = first.select("source", F.col("digit").alias("high"))
    ends = first.join(second, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", (F.shiftleft("high", DIGIT_BITS) + F.col("low")).alias("threshold"))
    return (goals.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs", F.coalesce("threshold", F.lit(0)).alias("threshold")))


def _crossing(totals: DataFrame, goals: DataFrame) -> DataFrame:
    """The digit of each source in which the running total passes what is missing, and what is left over there."""
    earlier = Window.partitionBy("source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    running = totals.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    goals = goals.select(F.col("source").alias("of"), "missing")
    return (running.join(goals, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("total")))
            .select("source", "digit", "total", (F.col("missing") - F.col("before")).alias("left_over")))


def repeats(draw_col: Column) -> Column:
    """How often the mix takes a document that is joined with its source's sampling plan."""
    return F.col("epochs") + F.when(draw_col < F.col("threshold"), 1).otherwise(0)


def cycle_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources in code point order, null last."""
    ordered = materialize(sources.orderBy(F.col("source").asc_nulls_last())
                          .withColumn("place", F.monotonically_increasing_id()), "mix-sources")
    part = F.shiftright("place", 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition of the sort.
    offsets = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    rank = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    return (ordered.withColumn("part", part).join(offsets, "part")
            .select(*sources.columns, weight.alias("weight")))


def size_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int = 0) -> DataFrame:
    """The narrow table that mixing works on: ``id``, ``source``, ``size`` in words and ``draw``."""
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    return materialize(sized.withColumn("draw", draw(F.col("id"), F.col("size"), seed)), "mix-sizes")


def plan_mix(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0) -> DataFrame:
    """The sampling plan of every source of ``sized``, written once."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(fill_targets(cycle_weights(sources, weights), share, max_epochs), "mix-targets")
    return materialize(sampling_plan(sized, targets), "mix-plan")


def mix_documents(docs: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Repeat every row of ``docs`` (``doc_id``, ``text``, ``source``, ...) as often as the mix takes it.

    Null texts have size zero; a null source is a source of its own.  Rows
    with equal id and size are taken alike.  Other columns may have any name
    and stay as they are.  Only the plan is joined to the texts, one row per source.
    """
    plan = plan_mix(size_documents(docs, "doc_id", "text", "source", seed), weights, share, max_epochs)
    # The documents travel as one column, so no name of theirs can clash with the plan's.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = rows.join(plan, F.col("row.source").eqNullSafe(F.col("source")))
    times = repeats(draw(F.col("row.doc_id"), count_words(F.col("row.text")), seed))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of one and a half times all words takes of each document, with sources weighted 5, 2, 1 in turn."""
    sized = size_documents(read_texts(spark, folder, "documents"), "doc_id", "text", "source")
    plan = plan_mix(sized, SOURCE_WEIGHTS, TOTAL_SHARE).withColumnRenamed("source", "of")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                    (F.col("size") * repeats(F.col("draw"))).alias("taken")))
