"""Dataset manifests, centroid clusters and token counts: every column of the jobs against a plain version."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import clusters, manifest, token_counts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# All texts here are made up for the tests.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "a\n\nb\na", "É́ß 你好 🙂 x y", "<|endoftext|> it's 12'd", "x<|startoftext|>y",
             "long\n" * 30_000, "w" * 5000, "ΑΣ ΣΑΣ.", "a ́b\x1cc\x0bd"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        source = rng.choice(["hot"] * 8 + [None, "", "é", "z", "Z", "a" * 40])
        text = rng.choice(ODD_TEXTS) if i % 5 == 0 else "\n".join(" ".join(rng.choices(["red", "Blue,", "it's", "9am", "naïve"], k=4)) for _ in range(3))
        rows.append((i * 7 % 1009, text, rng.choice(["en", None]), source, None if text is None else len(text)))
    rows.append((5000, "alone", "en", "one document", 5))
    return written(spark, rows, DOCS, tmp_path_factory.mktemp("docs"), "documents")


def plain_manifest(rows):
    """Leaves, proofs and roots by building the whole tree in lists."""
    def leaf(r, text):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)))

    def tree(nodes):
        """The top of the nodes and each one's siblings up to it, as (left, right)."""
        paths, at = [[] for _ in nodes], list(range(len(nodes)))
        while len(nodes) > 1:
            for i, place in enumerate(at):
                run = nodes[place // 3 * 3 : place // 3 * 3 + 3]
                paths[i].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
                at[i] = place // 3
            nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        return nodes[0], paths

    groups = {}
    for r in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id)):
        groups.setdefault(r.source, []).append(r)
    tops = [tree([leaf(r, r.text) for r in members]) for members in groups.values()]
    root, above = tree([top for top, _ in tops])
    found = {}
    for members, (top, paths), upper in zip(groups.values(), tops, above):
        for r, path in zip(members, paths):
            text = r.text.replace("\n", "") if r.text and zlib.crc32(str(r.doc_id).encode()) % 2 == 0 else r.text
            node = leaf(r, text)
            for left, right in path + upper:
                node = sha(left + node + right)
            found[r.doc_id] = (leaf(r, r.text), top, root, sha("".join(a + b for a, b in path + upper)), node, node == root)
    return found


@pytest.mark.parametrize("levels", [manifest.LEVELS, 2])
def test_manifest_matches_plain_tree(spark, folder, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SPAN", 3**levels)
    found = {r[0]: tuple(r)[1:] for r in manifest.document_manifest(spark, folder).collect()}
    assert found == plain_manifest(spark.read.parquet(f"{folder}/documents.parquet").collect())
    assert {v[-1] for v in found.values()} == {True, False}


def test_manifest_of_odd_tables(spark):
    none = manifest.build_manifest(spark.createDataFrame([], "id long, g string, path int"), "id", "g", F.lit("x"))
    assert none.columns == ["id", "g", "leaf", "path", "subroot", "root"] and none.count() == 0
    rows = [(1, "g", 7, "a"), (1, "g", 7, "a"), (None, None, None, "b"), (2, "g", 1, "c")]
    frame = spark.createDataFrame(rows, "id long, g string, at int, digest string")
    found = manifest.build_manifest(frame, "id", "g", F.sha2("digest", 256)).collect()
    assert sorted(str(tuple(r)[:4]) for r in found) == sorted(map(str, rows))
    assert {r.root for r in found} == {sha(sha("b") + sha(sha("a") * 2 + sha("c")))}


def test_token_counts_match_the_tokenizer(spark, folder, monkeypatch):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = {}
    for r in rows:
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
        expected[r.doc_id] = (len((r.text or "").encode()), n, n > 2048)
    for common in (token_counts.COMMON_BYTES, 320):
        monkeypatch.setattr(token_counts, "COMMON_BYTES", common)
        found = token_counts.document_token_counts(spark, folder).collect()
        assert len(found) == len(rows) and {r[0]: tuple(r)[1:] for r in found} == expected


def test_token_counts_of_odd_tables(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    frame = spark.createDataFrame([(None, "a b", 1), (None, None, 2), ("k", "a a", 3), ("k", "a a", 3)], "word string, n string, id int")
    found = {tuple(r) for r in token_counts.count_tokens(frame, "word", "n", tokenizer).collect()}
    assert found == {(None, 3, 2), ("k", 6, 4)}
    assert token_counts.count_tokens(frame.limit(0), "word", "n", tokenizer).count() == 0


def plain_clusters(vectors):
    """Lloyd's rounds in exact whole numbers; ``vectors`` maps ids to lists."""
    kept = {i: [int(np.floor(64 * float(x))) for x in v] for i, v in vectors.items()
            if v is not None and len(v) == 64 and None not in v and np.isfinite(v).all()}
    centers = [kept[i] for i in sorted(kept, key=lambda i: sha(f"1:{i}"))[:16]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centers))

    for _ in range(3):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(col) // len(members[i]) for col in zip(*members[i])] if i in members else c for i, c in enumerate(centers)]
    found = {i: nearest(v) for i, v in kept.items()}
    per = {}
    for d, c in found.values():
        per[c] = per.get(c, 0) + d
    return {i: (c, d, per[c], sum(per.values()), sha(",".join(map(str, centers[c])))) for i, (d, c) in found.items()}


@pytest.mark.parametrize("cells", [clusters.CELLS, 64])
def test_clusters_match_plain_rounds(spark, tmp_path, monkeypatch, cells):
    monkeypatch.setattr(clusters, "CELLS", cells)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=64) + 3 * (i % 5)).astype("f4").tolist()) for i in range(150)]
    rows += [(200 + i, [0.5] * 64) for i in range(40)]
    rows += [(300, None), (301, []), (302, [1.0] * 63), (303, [None] + [1.0] * 63), (304, [float("nan")] * 64), (305, [float("inf")] * 64)]
    folder = written(spark, rows, "vec_id long, embedding array<float>", tmp_path, "embeddings")
    found = {r[0]: tuple(r)[1:] for r in clusters.embedding_clusters(spark, folder).collect()}
    assert found == plain_clusters(dict(rows))


def test_clusters_of_odd_tables(spark, tmp_path):
    folder = written(spark, [(1, None)], "vec_id long, embedding array<float>", tmp_path, "embeddings")
    none = clusters.embedding_clusters(spark, folder)
    assert none.count() == 0 and none.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    frame = spark.createDataFrame([(None, [1, 2], "x"), (7, [1, 2], "y"), (7, [9, 9], "y"), (8, [1 << 40, 0], "z")], "id int, part array<long>, vector string")
    found, centers = clusters.cluster_vectors(frame, "id", "part", F.col("vector"), k=5, dimensions=2, rounds=2)
    assert sorted(map(str, map(tuple, found.collect()))) == ["(7, 0, 0)", "(7, 2, 0)", "(None, 0, 0)"] and len(centers) == 3
