"""Each operator on small built rows, against a brute-force version, a round trip or held-out labels."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import bpe, embeddings, language, lines, mixing, pages, records, rules, simhash, urls

TOKENIZERS = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, size string"
# All texts here are made up for the tests.
ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "two words", "a\n\nb\na", "É́ß 你好 🙂  x", "<|endoftext|> it's 12'd", "long " * 30_000]


def frame(spark, texts, source="s"):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "en", source, "keep") for i, t in enumerate(texts)], DOCS)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def linked(ids, near):
    root = {i: i for i in ids}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in ids:
        for b in ids:
            if near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    base = words(rng, 200)
    texts = ODD_TEXTS + [base] + [base.replace(w, "zz", 1) for w in base.split()[::8]] + [words(rng, 30) for _ in range(20)]
    rows = simhash.simhash_groups(frame(spark, texts), "doc_id", "text").collect()
    prints = {r["id"]: r["fingerprint"] % 2**64 for r in rows}
    assert len(rows) == len(texts) and prints[0] == prints[1] == prints[2] == 0
    assert {r["id"]: r["component"] for r in rows} == linked(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)


def test_near_fingerprints_in_a_large_posting():
    values = np.random.default_rng(0).choice(1 << 16, 3000, replace=False).astype(np.int64) | np.int64(-(1 << 62))
    a, b = simhash.near_members(values, np.array([3000]), np.array([-(1 << 16)]), 2)
    expected = {(x, y) for x in values.tolist() for y in values.tolist() if x < y and ((x ^ y) % 2**64).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == expected


@pytest.mark.parametrize("pairwise", [lines.PAIRWISE, 2])
def test_line_dedup_matches_all_pairs(spark, monkeypatch, pairwise):
    monkeypatch.setattr(lines, "PAIRWISE", pairwise)
    monkeypatch.setattr(lines, "PROPOSED", (1, 2, 1 << 62))
    rng = random.Random(2)
    seeds = [words(rng, n).split() for n in (4, 5, 9, 12, 30)]
    texts = ODD_TEXTS[:-1]
    for _ in range(60):
        line = [w if rng.random() > 0.08 else "edit" + str(rng.randint(0, 9)) for w in rng.choice(seeds)]
        texts.append(" ".join(line) + "\n" + words(rng, 6) + "\n" + " ".join(line[:-1]))
    found = lines.drop_repeated_lines(frame(spark, texts), "doc_id", "text")
    assert found.columns == ["doc_id", "text", "lang", "source", "size", "n_removed_lines"]
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            line_set = set(line.encode().lower().split())
            if not line_set or not any(len(line_set & s) >= 0.8 * len(line_set | s) - 1e-9 for s in seen):
                kept.append(line)
            if line_set:
                seen.append(line_set)
        expected[i] = None if text is None else "\n".join(kept)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_word_hashes_depend_on_the_word_alone():
    # Made-up words that cross the steps in which bytes are hashed, one of them longer than a step.
    rng = random.Random(4)
    pool = ["a", "A", "a\x00", "ab", "ba", "\x00", "É", "é", "x" * 200_000] + [words(rng, 1) for _ in range(300)]
    chosen = pool + rng.choices(pool[:8] + pool[9:], k=60_000)
    hashes, counts, *_ = lines.hashed_lines(pa.array([" ".join(chosen[:700]), "\t".join(chosen[700:])]))
    assert counts.tolist() == [700, len(chosen) - 700]
    lower = [w.encode().lower() for w in chosen]
    assert len(set(zip(lower, hashes.tolist()))) == len(set(lower)) == len(set(hashes.tolist()))


def test_line_index_travels_in_bulk_and_compares_every_pair_once(monkeypatch):
    monkeypatch.setattr(lines, "CHUNK", 10)
    n, frequent, rare = 60, (30 << lines.WORD_BITS) + 5, (6 << lines.WORD_BITS) + 7
    sets = pa.table({"rank": range(n), "open": [True] * n, "size": pa.array([20] * n, pa.int32()), "sketch_a": [0] * n, "sketch_b": [0] * n,
                     "prefix": [[3, rare, frequent]] * n}).to_batches()[0]
    members = lines.index_members(sets, np.ones(1 << lines.COUNT_BITS, bool))
    rows = lines.packed(members["word"] % 2 + members["low"] % 2, members)
    assert rows.num_rows <= 3 and len(members) > 2 * n
    back = np.frombuffer(b"".join(rows.column("records").to_pylist()), lines.MEMBER)
    assert sorted(back.tolist()) == sorted(members.tolist())
    pairs = {rare: Counter(), frequent: Counter()}
    for word, low, high in {(m["word"], m["low"], m["high"]) for m in members}:
        entry = np.sort(members[(members["word"] == word) & (members["low"] == low) & (members["high"] == high)], order="rank")
        later, earlier, _ = lines.Members(entry, 0.8).propose(np.array([len(entry)]), np.array([low != high]), n)
        pairs[word].update(zip(entry["rank"][later].tolist(), entry["rank"][earlier].tolist()))
    every = Counter((a, b) for a in range(n) for b in range(a))
    assert pairs == {rare: every, frequent: every}


def test_bpe_equals_the_tokenizers_library_and_decodes_back(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    spec, plain = bpe.read_tokenizer(path), Tokenizer.from_file(path)
    texts = ODD_TEXTS + ["aaaa aaa   b", "x \n y \n\n  z ", "tab\tend ", "a\x00b\x85c", " 's 't 're"]
    ids = frame(spark, texts).withColumn("ids", bpe.encode_text(F.col("text"), spec))
    for row in ids.withColumn("back", bpe.decode_ids(F.col("ids"), spec)).collect():
        assert row["ids"] == plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_records_round_trip_in_id_order(spark, tmp_path):
    spec = open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8").read()
    plain = Tokenizer.from_str(spec)
    index = records.write_records(frame(spark, ODD_TEXTS).repartition(3), "doc_id", "text", spec, 1, f"file:{tmp_path}/out")
    start = 0
    # Read in an order of its own, as a training job does.
    rows = {r["id"]: r for r in records.read_records(index.orderBy(F.xxhash64("id")), f"file:{tmp_path}/out").collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[i]["start"], np.frombuffer(rows[i]["payload"], "<u2").tolist()) == (start, ids)
        start += len(ids)


def test_every_column_of_the_token_records(spark, tmp_path):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = [(i * 31 % 101, text) for i, text in enumerate(ODD_TEXTS * 3)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, records.document_token_records(spark, str(tmp_path)).collect())) == expected


def test_record_checksums_are_standard_and_notice_damage():
    crc = records.Crc32c()
    unmask = lambda m: ((m := (int(m) - records.MASK_DELTA) % 2**32) >> 17 | m << 15) % 2**32
    assert unmask(crc.masked([b"123456789"])[0]) == 0xE3069283  # the published check value
    data = records.frame([b"ab", b"", b"x" * 1000], crc)
    assert records.unframe(data, [2, 0, 1000], crc) == [b"ab", b"", b"x" * 1000]
    with pytest.raises(ValueError):
        records.unframe(data[:-9] + b"y" + data[-8:], [2, 0, 1000], crc)


def test_other_columns_may_have_any_name(spark):
    names = ["threshold", "epochs", "target", "row", "of", "source_size", "lines", "_lines", "doc", "a.b"]
    rows = [(i, text, "s", *[f"{name} {i}" for name in names]) for i, text in enumerate(["one two three four five six\nx"] * 2 + ["seven"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    mixed = mixing.mix_documents(docs, (1.0,), 1.0)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == rows
    cleaned = lines.drop_repeated_lines(docs, "doc_id", "text")
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    expected = [(i, "" if i == 1 else text, *rest, 2 if i == 1 else 0) for i, text, *rest in rows]
    assert sorted(map(tuple, cleaned.collect())) == expected


def test_language_of_held_out_texts(spark, sf001):
    rows = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    held = rows.where("held_out and lang is not null and text is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert held > 0.95


def test_language_of_odd_texts(spark):
    pieces = language.public_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.learn_languages(learned, "text", "lang", pieces)
    texts = [None, "", "12 !?", "the dog", "und die katze", "the" * 5000]
    found = [r["p"]["lang_pred"] for r in frame(spark, texts).select("doc_id", language.predict_language(F.col("text"), model).alias("p")).orderBy("doc_id").collect()]
    assert found == ["und", "und", "und", "en", "de", "en"]
    nothing = language.learn_languages(learned.limit(0), "text", "lang", pieces)
    assert frame(spark, ["the"]).select(language.predict_language(F.col("text"), nothing).alias("p")).first()["p"]["lang_pred"] == "und"


def test_forward_pass_sums_all_segmentations():
    vocabulary = language.Vocabulary([b"ab", b"bc", b"abc"])
    model = language.LanguageModel(["x"], vocabulary, np.full((vocabulary.size, 1), 0.1))
    # a|b|c, ab|c, a|bc and abc.
    assert np.exp(model.score_words([b"abc"])[0, 0]) == pytest.approx(0.001 + 0.01 + 0.01 + 0.1)


def test_long_runs_score_like_one_forward_pass():
    vocabulary = language.Vocabulary(language.public_pieces(f"{TOKENIZERS}/piece_bpe_32k.model"))
    rng = np.random.default_rng(1)
    model = language.LanguageModel(["x", "y"], vocabulary, rng.dirichlet(np.ones(vocabulary.size), 2).T)
    chinese = "".join(map(chr, rng.integers(0x4E00, 0x4F00, 1500)))
    for run in (chinese, "donaudampfschifffahrtskapitän" * 9, "словобезпробелов" * 9, "a" * 700):
        parts = vocabulary.words_of(run)
        assert b"".join(parts) == b" " + run.encode()
        assert model.score_words(parts).sum(axis=0) == pytest.approx(model.score_words([b" " + run.encode()])[0])
    assert max(map(len, vocabulary.words_of(chinese * 7))) < 20


def test_language_of_a_text_with_a_long_run_of_unknown_characters(spark):
    pieces = language.public_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    run = "\U00013000" * 40
    assert not any(run[0].encode() in p for p in pieces)
    learned = spark.createDataFrame([("the cat and the dog " + run, "en"), ("der hund und die katze", "de")], "text string, lang string")
    for known in (learned, learned.withColumn("text", F.replace("text", F.lit(run), F.lit("")))):
        model = language.learn_languages(known, "text", "lang", pieces)
        assert np.isfinite(model.chances).all()
        found = frame(spark, [f"the dog and the cat {run} and the dog"]).select(language.predict_language(F.col("text"), model).alias("p")).first()["p"]
        assert found["lang_pred"] == "en" and 0.5 < found["score"] <= 1


def test_new_words_are_encoded_in_one_call(monkeypatch):
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        tokenizer_json = file.read()
    calls = []

    class Watched:
        def __init__(self, text):
            self.inner = Tokenizer.from_str(text)

        from_str = classmethod(lambda cls, text: cls(text))

        def __getattr__(self, name):
            calls.append(name)
            return getattr(self.inner, name)

    monkeypatch.setattr(records, "Tokenizer", Watched)
    text = words(random.Random(5), 2000) + " Caf\u00e9s, it's 12'd!"
    ids, counts = records.piecewise_encoder(tokenizer_json)([text])
    assert calls == ["encode_batch_fast"]
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]


def test_url_rules_and_model(spark):
    given = [("https://A.Example.com/en/x?q", "a.example.com", "/en/x", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
             ("http://xcom/", "xcom", "/", None, None), ("http://b.com", "b.com", "", None, None), ("http://s.net/es/", "s.net", "/es/", "net/es/", "block"),
             (None, "", "", None, None), ("no scheme", "", "", None, None), ("http://good.com/a#b", "good.com", "/a", "com/", "allow")]
    many = [(f"http://site{i}.com/fine/page{i}", "allow") for i in range(60)] + [(f"http://site{i}.net/es/casino{i}", "block") for i in range(60)]
    rows = spark.createDataFrame([(i, g[0]) for i, g in enumerate(given)] + [(100 + i, u) for i, (u, _) in enumerate(many)]
                                 + [(900, "http://other.org/es/casino77"), (901, "http://other.org/fine/page77")], "page_id long, url string")
    found = {r["id"]: r for r in urls.judge_urls(rows, "page_id", "url", urls.PAGE_RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(given):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == verdict or rule is None
    assert (found[900]["verdict"], found[901]["verdict"]) == ("block", "allow")


def test_url_counts_are_joined_without_broadcast(spark):
    # Made-up URLs.
    # A range, because Spark knows that it is small.
    rows = spark.range(20).selectExpr("id", "concat('http://a.com/', id) AS url", "if(id % 2 = 1, 'allow', 'block') AS verdict", "id div 5 AS group")
    scored = urls.score_urls(rows, urls.count_sequences(rows))
    assert scored.count() == 20
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_url_evidence_in_queries_and_without_scheme(spark):
    given = [f"http://site{i}.{end}" for i in range(80) for end in (f"com/show?id={i}&kind=recipe", f"net/es/show?id={i}&kind=casino")]
    odd = ["http://other.org/show?id=7&kind=recipe", "http://other.org/show?id=7&kind=casino", "other.org/show?id=7&kind=recipe", "other.org/show?id=7&kind=casino"]
    rows = spark.createDataFrame(list(enumerate(odd + given)), "page_id long, url string")
    found = {r["id"]: r for r in urls.judge_urls(rows, "page_id", "url", urls.PAGE_RULES).where("id < 4").collect()}
    assert found[0]["score"] > found[1]["score"] and found[2]["score"] > found[3]["score"]
    assert [found[i]["host"] for i in range(4)] == ["other.org", "other.org", "", ""]


def test_url_scores_use_exact_counts(spark):
    rng = random.Random(8)
    given = [f"http://{''.join(rng.choices('abcdefghijklmnopqrstuvwxyz0123456789', k=30))}.{end}" for end in ("com/", "net/es/") for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    judged = urls.judge_urls(rows, "page_id", "url", urls.PAGE_RULES)
    seen = {v: (Counter(), Counter()) for v in (urls.ALLOW, urls.BLOCK)}
    text = F.element_at(F.array(*map(F.lit, given)), F.col("id").cast("int") + 1)
    found = judged.select("*", text.alias("text"), (F.pmod(F.xxhash64(text), F.lit(urls.CALIBRATION_PARTS)) == 0).alias("kept_out")).collect()
    padded = lambda r: b"\0" * urls.ORDER + r["text"].encode() + b"\0"
    for r in found:
        for at in range(urls.ORDER, len(padded(r)) if not r["kept_out"] else 0):
            for k in range(urls.ORDER + 1):
                seen[r["verdict"]][0][padded(r)[at - k : at + 1]] += 1
                seen[r["verdict"]][1][padded(r)[at - k : at]] += 1
    for r in found:
        total = 0.0
        for at in range(urls.ORDER, len(padded(r))):
            for verdict, sign in ((urls.ALLOW, 1), (urls.BLOCK, -1)):
                chance = 1 / 256
                for k in range(urls.ORDER + 1):
                    chance = (seen[verdict][0][padded(r)[at - k : at + 1]] + urls.BACK_OFF * chance) / (seen[verdict][1][padded(r)[at - k : at]] + urls.BACK_OFF)
                total += sign * np.log(chance)
        assert r["score"] == pytest.approx(total / (len(padded(r)) - urls.ORDER), abs=1e-9)


def test_page_text():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><div id=wrap><div class="post">
      <h2>Title</h2><p>One &lt;two&gt; a < b\n three.</p><div class="ad">Buy</div><p>Short<p>Next <a href=x>link</a> word</div><aside>More</aside>
      <section id="comments"><article>Nice!</article></section></div><script>var t="</p>";</script><footer>c</footer>"""
    assert pages.main_text(page) == "Title\nOne <two> a < b three.\nShort\nNext link word"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize("wrapper", ["form", "div class=widget", "div class='top banner'"])
def test_page_text_overrules_a_single_mark(wrapper):
    rng = random.Random(7)
    texts = [words(rng, n) for n in (6, 60, 45, 12, 70)]
    body = "".join(f"<p>{t}</p>" for t in texts)
    menu = "<nav><a href=a>Home</a></nav>"
    end = f"<footer>{words(rng, 40)}</footer>"
    for inner in (body, f"<article>{body}</article>"):
        assert pages.main_text(f"<body>{menu}<{wrapper}>{inner}</{wrapper.split()[0]}>{end}") == "\n".join(texts)
    links = "<ul>" + "".join(f"<li><a href={i}>Other story {i}</a></li>" for i in range(5)) + "</ul>"
    assert pages.main_text(f"<article>{body}{links}{body}</article>") == "\n".join(texts * 2)
    assert pages.main_text(f"<article>{body}<div class=ad>{words(rng, 12)}</div><{wrapper}>Sign up</{wrapper.split()[0]}>{body}</article>") == "\n".join(texts * 2)


@pytest.mark.parametrize("n", [25, 60, 100])
def test_page_text_leaves_out_marked_blocks_of_any_length(n):
    rng = random.Random(n)
    article, other = words(rng, 70), "OTHER " * n
    for mark in ("div class=ad", "div class='sidebar'", "div id=cookie-notice", "div class=header", "div class=footer", "form", "div class=comments"):
        block = f"<{mark}><p>{other}</p></{mark.split()[0]}>"
        # A header within an article belongs to it.
        within = [] if "header" in mark else [f"<main><p>{article}</p>{block}</main>"]
        for page in (f"{block}<article><p>{article}</p></article>", f"<article><p>{article}</p></article>{block}", *within):
            assert pages.main_text(f"<body>{page}</body>") == article, mark


@pytest.mark.parametrize("junk", ["<a ", '<a href="', "<a '", "<svg ", "<!x", "<!--", "<script ", "<div>", "<div></p>", "<p>one two</p><li><a>x</a></li>"])
def test_page_text_of_large_broken_pages_takes_seconds(junk):
    started = time.process_time()
    assert pages.main_text("<article>Hello there you</article>" + junk * (600_000 // len(junk))).startswith("Hello there you")
    assert time.process_time() - started < 10


def test_page_text_keeps_what_follows_icons_and_lies_in_formulas():
    page = """<body><svg class="icon" viewBox='0 0 1 1'/><math/><article><p>Before <svg><path d="M0"/><text>icon</text></svg>the sum</p>
      <p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><object data="a.pdf"><p>Read the file.</p></object></article></body>"""
    assert pages.main_text(page) == "Before the sum\nSo x=2 holds.\nRead the file."


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 7)
        ratings = [rng.randint(-5, 5) for _ in range(n)]
        edges = [(i, j, rng.randint(1, 3)) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5]
        cost = lambda kept: (sum(abs(r) for r, k in zip(ratings, kept) if r and k != (r > 0))
                             + sum(c for a, b, c in edges if kept[a] != kept[b]))
        assert cost(pages.content_side(ratings, edges)) == min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))


def test_water_filling_caps_and_shares_the_rest(spark):
    texts = [(i, "w " * (10 + i % 7), None if i % 5 == 0 else "abcd"[i % 4]) for i in range(400)] + [(999, None, "empty")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    sized = mixing.size_documents(docs, "doc_id", "text", "source")
    plan = {r["source"]: r for r in mixing.plan_mix(sized, (5.0, 2.0, 1.0), 1.5).collect()}
    sizes = Counter()
    for _, text, source in texts:
        sizes[source] += len((text or "").split())
    weights = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate([*sorted(s for s in sizes if s), None])}
    target, open_sources, rest = {}, {s for s in sizes if sizes[s]}, 1.5 * sum(sizes.values())
    while True:
        share = {s: rest * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = [s for s in open_sources if share[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * sizes[s]
            rest -= target[s]
            open_sources.remove(s)
    target |= share
    assert {s: plan[s]["target"] for s in target} == pytest.approx(target)
    taken = Counter()
    for row in mixing.mix_documents(docs, (5.0, 2.0, 1.0), 1.5).collect():
        taken[row["source"]] += len((row["text"] or "").split())
    assert all(abs(taken[s] - target[s]) <= 10 for s in target)


def test_quality_rules_reject_boilerplate_only(spark):
    rng = random.Random(4)
    texts = [words(rng, 80) + "\nShared line with a number of words" for _ in range(30)] + [f"{words(rng, 10)}\n" + "Menu text that every page of this host repeats in full " * 5 for _ in range(30)]
    found = {r["id"]: r for r in rules.judge_documents(frame(spark, texts + ODD_TEXTS), "doc_id", "text", "source").collect()}
    assert len(found) == 70
    assert all(found[i]["kept"] for i in range(30))
    assert not any(found[i]["kept"] for i in range(30, 70))
    assert (found[66]["n_words"], found[66]["n_dup_lines"]) == (3, 1)
    assert found[69]["n_repeat_words"] == 30_000


def test_quality_rules_take_out_frequent_lines(spark):
    rng = random.Random(6)
    own = [words(rng, 80) for _ in range(30)]
    texts = [f"{text}\n\n  Shared LINE of this host\nlast {i}\nshared line of this host" for i, text in enumerate(own)]
    found = {r["id"]: r for r in rules.judge_documents(frame(spark, texts), "doc_id", "text", "source").collect()}
    for i, text in enumerate(own):
        left = f"{text}\n\nlast {i}"
        assert found[i]["text"] == left and found[i]["kept"]
        assert found[i]["boilerplate_share"] == pytest.approx(1 - len(left) / len(texts[i]))
    few = rules.judge_documents(frame(spark, texts[:20]), "doc_id", "text", "source").collect()
    assert {r["id"]: r["text"] for r in few} == dict(enumerate(texts[:20]))


def test_quality_rules_shuffle_no_text_for_a_few_frequent_lines(spark, monkeypatch):
    rng = random.Random(7)
    own, hosts = [words(rng, 60) for _ in range(75)], ["a", "b", None]
    # Each host has a frequent line of its own. Two texts of host b also hold that of host a, which is rare there and stays.
    extra = ["\nline of a" if i in (1, 4) else "" for i in range(75)]
    rows = [(i, f"{text}\nline of {hosts[i % 3]}{extra[i]}", "en", hosts[i % 3], "") for i, text in enumerate(own)]
    odd = [rows[0], rows[0], (None, own[0] + "\nLINE of a ", "en", "a", ""), *[(100 + i, text, "en", None, "") for i, text in enumerate(ODD_TEXTS)]]
    docs, results, joins = spark.createDataFrame(rows + odd, DOCS), [], []
    # Joins without a hint are shuffled, as those of large tables are.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, limit in (("FEW_LINES", 3), ("FEW_PER_HOST", 0), ("FEW_LINES", 2)):
            with monkeypatch.context() as patch:
                patch.setattr(rules, name, limit)
                judged = rules.judge_documents(docs, "doc_id", "text", "source")
            joins.append("SortMergeJoin" in judged._jdf.queryExecution().executedPlan().toString())
            results.append(judged.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert joins == [False, True, True]
    first, *others = [sorted(map(str, result)) for result in results]
    assert all(other == first for other in others) and len(first) == len(rows + odd)
    texts = {r["id"]: r["text"] for r in results[0]}
    assert all(texts[i] == text + extra[i] for i, text in enumerate(own))


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK", 20)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(1, 16))
    vectors = [v.tolist() for v in np.concatenate([base + 0.1 * rng.normal(size=(70, 16)), rng.normal(size=(60, 16))])]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], (1e30 * base[0]).tolist()]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r["id"]: r for r in embeddings.near_vectors(rows, "vec_id", "embedding").collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in [*enumerate(vectors), (135, odd[5])]}
    near = {i: {j for j in usable if i != j and usable[i] @ usable[j] >= 0.95} for i in usable}
    true = sum(map(len, near.values()))
    assert 0.9 * true <= sum(r["n_links"] for r in found.values()) <= true
    assert all(found[i]["n_links"] <= len(near.get(i, ())) for i in found)
    assert all(found[i]["component"] == i for i in range(130, 135))


def test_only_pairs_with_enough_collisions_are_verified():
    rng = np.random.default_rng(8)
    units = rng.normal(size=(200, 16))
    units[:20] = units[0] + 0.05 * rng.normal(size=(20, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    plan = embeddings.Projections.calibrate(200, 16, 0.95, 0.95, 0)
    a, b = np.triu_indices(200, 1)
    near = np.abs((units[a] - units[b]) @ plan.counted) <= plan.half_width
    candidates = (near.sum(axis=1) >= plan.needed).sum()
    keys, chunk = np.zeros((200, 2), np.int64), np.zeros(200, np.int32)
    link = lambda cosine, table: embeddings.link_buckets(units, np.ones(200), keys, chunk, np.array([200]), np.array([table]), plan, cosine)[0]
    # With no bar on the cosine the links are the pairs that the count proposes; a later table proposes none of them again.
    assert link(-2.0, 0).sum() == 2 * candidates and link(-2.0, 1).sum() == 0
    assert candidates < 600 and (link(0.95, 0)[:20] >= 17).all()


def test_equal_vectors_link_by_their_number(spark):
    vectors = [(i, [1.0, 2.0, 3.0]) for i in range(3000)] + [(i, [1.0, 2.0, 3.1]) for i in range(3000, 3010)] + [(5000, [-1.0, 0.0, 0.0]), (5001, [-1.0, -0.0, 0.0])]
    rows = spark.createDataFrame(vectors[::-1], "vec_id long, embedding array<float>")
    found = Counter((r["n_links"], r["component"]) for r in embeddings.near_vectors(rows, "vec_id", "embedding").collect())
    assert found == {(3009, 0): 3010, (1, 5000): 2}


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    spec = bpe.read_tokenizer(f"{TOKENIZERS}/byte_bpe_50k.json")
    empty = [simhash.simhash_groups(docs, "doc_id", "text"), lines.drop_repeated_lines(docs, "doc_id", "text"), docs.select(bpe.encode_text(F.col("text"), spec)),
             mixing.mix_documents(docs, (1.0,), 1.5), rules.judge_documents(docs, "doc_id", "text", "source"),
             urls.judge_urls(docs, "doc_id", "text", urls.PAGE_RULES), docs.select(pages.extract_text(F.col("text"))),
             embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id", "embedding")]
    assert all(df.count() == 0 for df in empty)


def test_pipeline_keeps_document_columns(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == [*docs.columns, "ids", "n_tokens"]
    assert 0 < result.select("doc_id").distinct().count() <= docs.count()
