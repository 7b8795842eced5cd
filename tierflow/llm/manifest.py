"""A hash tree over a dataset: one root that vouches for every row.

Every row has a digest, its leaf.  The leaves of a group stand in the order
of their ids, and every three neighbours are hashed together, level by level,
until one digest is left; the groups' digests are joined to one root in the
same way.  The digests next to a row's ancestors are its proof: with them
anybody can compute the root again from the row alone.

A level needs only fixed offsets.  A node is kept in the row of its first
leaf, so its neighbours at level k lie 3^k and 2 * 3^k rows away, where lag
and lead find them.  Windows hold a fixed number of neighbouring leaves of a
group, several levels high; the nodes on top of them are the leaves of the
next such step.  So a group of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierflow.llm.storage import materialize, read_texts

RUN = 3
#: Levels of the tree that one window covers, and the leaves below them.
LEVELS = 7
SPAN = RUN**LEVELS


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts as lowercase hex digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """A digest of the values that tells null from empty and keeps their borders."""
    texts = [value.cast("string") for value in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``at``, the place of each row in the order of the whole table, counted from zero.

    Rows are numbered within the partitions of a sorted table; the sizes of
    the partitions before give the rest.
    """
    rows = materialize(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("at", 33).alias("part")
    sizes = rows.groupBy(part).count()
    # One row per partition of the sorted table.
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    numbered = rows.withColumn("part", part).join(F.broadcast(before), "part")
    return numbered.withColumn("at", F.col("at") - F.shiftleft("part", 33) + F.col("before")).drop("part", "before")


def climb(nodes: DataFrame, most: int, trees: int) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to the nodes of one or more trees.

    ``tree`` and ``at`` say where a node stands, ``n`` how many nodes its tree
    has there, at most ``most``.  ``path`` lists the digests to the left and
    right of each ancestor up to the root.
    """
    if most <= 1 and trees <= 1:
        no_path = F.array().cast("array<struct<left:string,right:string>>")
        return nodes.select("*", no_path.alias("path"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    if most <= 1:
        tops = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("n"), "digest")
        above = climb(tops, trees, 1).select(F.col("at").alias("tree"), "path", "root")
        return nodes.join(above, "tree").withColumn("subroot", F.col("digest"))
    span = F.floor(F.col("at") / SPAN)
    near = Window.partitionBy("tree", "span").orderBy("at")
    levels = nodes.withColumns({"span": span, "node": F.col("digest")})
    for k in range(LEVELS):
        step = RUN**k
        levels = levels.withColumns({f"{way.__name__}{i}": F.coalesce(way("node", i * step).over(near), F.lit(""))
                                     for way in (F.lag, F.lead) for i in (1, 2)})
        slot, open_level = F.floor(F.col("at") / step) % RUN, F.col("n") > step
        # What lies beyond the run of three belongs to other parents.
        left = F.when(slot == 0, "").when(slot == 1, F.col("lag1")).otherwise(F.concat("lag2", "lag1"))
        right = F.when(slot == 2, "").when(slot == 1, F.col("lead1")).otherwise(F.concat("lead1", "lead2"))
        parent = F.when(open_level, digest(F.col("node"), F.col("lead1"), F.col("lead2"))).otherwise(F.col("node"))
        levels = levels.withColumns({
            f"beside{k}": F.when((F.col("at") % step == 0) & open_level, F.struct(left.alias("left"), right.alias("right"))),
            "node": F.when(F.col("at") % (step * RUN) == 0, parent)})
    tops = levels.where(F.col("at") % SPAN == 0).select(
        "tree", F.col("span").alias("at"), F.ceil(F.col("n") / SPAN).alias("n"), F.col("node").alias("digest"))
    above = climb(materialize(tops, "tree-tops"), -(-most // SPAN), trees).select(
        "tree", F.col("at").alias("span"), F.col("path").alias("above"), "subroot", "root")
    # The last node that began at or before a row is the row's ancestor.
    beside = [F.last(f"beside{k}", ignorenulls=True).over(near) for k in range(LEVELS)]
    found = levels.select(*nodes.columns, "span", F.array_compact(F.array(*beside)).alias("beside")).join(above, ["tree", "span"])
    return found.select(*nodes.columns, F.concat("beside", "above").alias("path"), "subroot", "root")


def build_manifest(rows: DataFrame, id_col: str, group_col: str, leaf: Column) -> DataFrame:
    """Add ``leaf``, ``path``, ``subroot`` (of the row's group) and ``root`` to every row.

    Groups are ordered by name, null first; their rows by id, null first, and
    rows with equal ids by leaf, so repeated rows give the same root in any
    order.  Columns that already have one of the four names are replaced.
    ``rows`` should hold only columns worth carrying along: it is sorted.
    """
    kept = [c for c in rows.columns if c not in ("leaf", "path", "subroot", "root")]
    leaves = rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf.alias("digest"), F.struct(*kept).alias("row"))
    leaves = in_order(materialize(leaves, "leaves"), "group", "id", "digest")
    groups = in_order(leaves.groupBy("group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")), "first")
    groups = groups.select(F.col("group").alias("name"), F.col("at").alias("tree"), "first", "n")
    most, trees = groups.agg(F.max("n"), F.count(F.lit(1))).first()
    nodes = leaves.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("at") - F.col("first")).alias("at"), "n", "digest", "row")
    return climb(nodes, most or 0, trees).select("row.*", F.col("digest").alias("leaf"), "path", "subroot", "root")


def proof(path: Column) -> Column:
    """All digests of a path, from the leaf up and from left to right, as one text."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Vouch for all documents with one root, and show that the proofs expose lost line breaks.

    Half of the documents, chosen by their id, are checked with the line
    breaks of their text deleted; those that had any must fail.
    """
    docs = read_texts(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("digest"), row_digest(*fields, tampered).alias("found"))
    manifest = build_manifest(leaves, "doc_id", "source", F.col("digest"))
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof(F.col("path")), 256).alias("proof_sha256"),
        fold(F.col("found"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
