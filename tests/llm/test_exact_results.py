"""Corpus operators against brute force, round trips and built cases."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsekit.llm import (html_text, jobs, language_id, line_dedup, lm_scoring, mixing, neighbours, packing, quality_rules, simhash,
                          toxicity)


def groups(values, close):
    """Smallest member reachable from each value, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            low = min(root[b] for b in values if close(a, b))
            changed |= low < root[a]
            root[a] = min(low, root[a])
    return root


@pytest.mark.parametrize("pairwise", [64, 1])
@pytest.mark.parametrize("bits", [0, 1, 2])
def test_fingerprint_links_connect_like_all_pairs(spark, monkeypatch, pairwise, bits):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = random.Random(bits)
    values = set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value - (1 << 64 if value >> 63 else 0))
            for _ in range(rng.choice((1, 2, 3))):
                value ^= 1 << rng.randrange(64)
    from pulsekit.llm.components import connected_components
    table = spark.createDataFrame([(v,) for v in values], "bits long")
    found = {r.node: r.root for r in connected_components(simhash.near_links(table, bits)).collect()}
    want = groups(sorted(values), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= bits)
    assert {v: found.get(v, v) for v in values} == want


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(1)
    lines = ["w " * n + str(n) for n in (1, 2, 3, 4, 6)] + ["", " "]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(1, 14))) for i in range(40)}
    texts[40] = None
    least, places = 12, []
    for i, text in texts.items():
        places.append([(k, x) for k, x in enumerate((text or "").split("\n")) if x.strip()])
    want = {}
    for d, own in enumerate(places):
        gone = set()
        for p in range(len(own)):
            for e in range(d + 1):
                for q in range(len(places[e]) if e < d else p):
                    n = 0
                    while p + n < len(own) and q + n < len(places[e]) and own[p + n][1] == places[e][q + n][1]:
                        n += 1
                    if n and sum(len(x.split()) for _, x in own[p:p + n]) >= least:
                        gone |= set(range(own[p][0], own[p + n - 1][0] + 1))
        want[d] = texts[d] and "\n".join(x for k, x in enumerate(texts[d].split("\n")) if k not in gone)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_runs(docs, least).collect()} == want


def test_packing_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: "Hello world, it's 2024!  ", 2: None, 3: "été 日本 🙂\n\n" * 40, 4: "a" * 500, 5: "some words " * 300,
             6: "a <|endoftext|> b<|endoftext|><|endoftext|>\n <|endoftext |>"}
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in texts.items()], "doc_id long, text string, source string")
    pieces = packing.pack(docs, packing.load_encoder(f"{folder}/byte_bpe_50k.tiktoken"), length=64, bin_bytes=2000).collect()
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for i, text in texts.items():
        own = sorted((p.start, np.frombuffer(p.tokens, "<u4").tolist()) for p in pieces if p.doc_id == i)
        assert sum((ids for _, ids in own), []) == reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert [s for s, _ in own] == np.cumsum([0] + [len(ids) for _, ids in own])[:-1].tolist()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + len(p.tokens) // 4
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def test_ids_of_texts_that_the_fast_encoder_cannot_split():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.load_encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ("a" + " " * 3_000_000 + "b c", " " * 1_500_000, "a \n" + "\n" * 1_200_000 + " x <|endoftext|> " + " " * 10_000 + "\t y"):
        assert packing.token_ids(encoder, text).tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["", " ", "a", "a  b   c", "  \n\n  a", "a   ", "x\u3000\u3000 y \xa0 \x85z", "<|endoftext|>   <|endoftext|>", " \x1c  a"])
def test_texts_cut_in_white_space_keep_their_ids(text):
    encoder = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert packing.token_ids(encoder, text, longest=1).tolist() == packing.token_ids(encoder, text).tolist()


def test_windows_follow_the_source_mix():
    sizes, sources = [100] * 300, ["a"] * 200 + ["b"] * 100
    order = packing.serve(sizes, sources, {}, window=3000)
    assert sorted(order) == list(range(300))
    for at in range(0, 300, 30):
        assert Counter(sources[k] for k in order[at:at + 30]) == {"a": 20, "b": 10}


def test_mix_reaches_capped_targets(spark):
    assert mixing.capped_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}, 3) == pytest.approx(
        {"a": 30, "b": 120, "c": 60})
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["a", "b", "b", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs, mixing.ramped([5.0, 2.0, 1.0])).toPandas()
    sums = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums.taken - sums.target) < 10).all() and sums.target.sum() == pytest.approx(sums["size"].sum())
    assert (plan.taken <= 3 * plan["size"]).all()
    times = plan.explode("times").groupby("source", dropna=False).times
    assert times.mean()["a"] < 0.5 < times.mean()["b"]  # the heavy source comes early


def test_source_mix_places_every_copy_in_training_order(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i // 2, "w " * rng.randrange(0, 40), rng.choice(["a", "b", "b", None])) for i in range(300)]  # every id twice
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.source_mix(spark, str(tmp_path)).toPandas()
    assert len(found) == 300 and (found.taken == found.copies * found["size"]).all()
    copies = sorted((time, place, row.size_) for row in found.rename(columns={"size": "size_"}).itertuples()
                    for time, place in zip(row.times, row.places, strict=True) if row.size_)
    at = 0
    for _, place, size in copies:
        assert place == at
        at += size


def test_curriculum_inverts_the_integral(spark):
    schedule = [(0.0, 1.0), (0.4, 3.0), (0.4, 0.0), (0.6, 0.0), (1.0, 2.0)]
    table = spark.createDataFrame([(k / 50, mixing.pieces(schedule)) for k in range(51)],
                                  "part double, pieces array<struct<upto double, done double, time double, weight double, slope double>>")
    for row in table.withColumn("time", mixing.demand_time(table.part)).collect():
        moments = np.linspace(0, row.time, 20001)
        held = np.trapezoid(np.interp(moments, [0, 0.4, 0.4 + 1e-12, 0.6, 1], [1, 3, 0, 0, 2]), moments) / mixing.area(schedule)
        assert held == pytest.approx(row.part, abs=1e-3)


def test_repeated_words_match_brute_force():
    rng = np.random.default_rng(3)
    for n in (0, 7, 8, 9, 30, 200):
        for kinds in (1, 2, 5):
            ids = rng.integers(0, kinds, n)
            ids[n // 2:n // 2 + 10] = ids[:len(ids[n // 2:n // 2 + 10])]
            windows = Counter(tuple(ids[k:k + 8]) for k in range(n - 7))
            covered = {k + j for k in range(n - 7) if windows[tuple(ids[k:k + 8])] > 1 for j in range(8)}
            numbers = np.unique(ids, return_inverse=True)[1] if n else ids
            assert quality_rules.repeated_words(numbers.astype(np.int64)) == len(covered)


def test_rules_reject_what_labels_reject(spark):
    rng = random.Random(4)  # made-up texts: bad ones carry many symbols
    rows = [(i, " ".join("".join(rng.choices("abcdef", k=5)) + ("##" if i % 4 == 0 else "") for _ in range(40))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    assert all(r.kept == (r.doc_id % 4 != 0) for r in quality_rules.judge(docs, labels).collect())


def test_toxic_sentences_are_found(spark):
    rng = random.Random(5)  # made-up texts: "zork" is the only toxic word
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    rows = []
    for i in range(400):
        said = [" ".join(word() for _ in range(6)) for _ in range(5)]
        if i % 3 == 0:
            said[i % 5] += " zork"
        rows.append((i, ". ".join(said) + "."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    for r in toxicity.score(docs, toxicity.train(docs, labels)).filter("doc_id >= 300").collect():
        assert (r.score >= 0.5) == (r.doc_id % 3 == 0)
        assert [x.sentence for x in r.offending] == ([r.doc_id % 5] if r.doc_id % 3 == 0 else [])


def test_mixed_languages_are_found(spark):
    english, german = "the quick brown fox jumps over the lazy dog", "der schnelle braune fuchs springt über den faulen hund"
    known = spark.createDataFrame([(1, english * 5, "en"), (2, german * 5, "de")], "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(1, english), (2, german), (3, f"{english} {english} {german}"), (4, "12 34"), (5, None)],
                                  "doc_id long, text string")
    rows = {r.doc_id: r for r in language_id.identify(mixed, language_id.train(known)).collect()}
    assert [rows[i].lang_pred for i in range(1, 6)] == ["en", "de", "en", "und", "und"]
    assert len(rows[1].languages) == 1 and {x.lang for x in rows[3].languages} == {"en", "de"}
    assert rows[3].score == pytest.approx(2 / 3, abs=0.1)


def test_language_model_losses_leave_the_own_text_out(spark):
    texts = {1: "a b a b a c", 2: "c c c d", 3: None, 4: "a b b", 5: "b a b a", 6: "c a", 7: ""}
    good = {1, 4, 5, 99}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    scores = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs, spark.createDataFrame([(i,) for i in good], "doc_id long")).collect()}

    def loss(doc, known, size=None):
        """Mean loss of a text under the texts ``known``, whose counts are scaled to ``size`` words."""
        known = [(texts[i] or "").split() for i in known if i != doc and i in texts]
        total = sum(map(len, known))
        scale = 1 if size is None else size / total
        single, pair = Counter(w for ws in known for w in ws), Counter(p for ws in known for p in zip(["", *ws], ws))
        single[""] = sum(map(bool, known))
        chance = lambda x, y: ((pair[x, y] * scale + 2 * (single[y] * scale + 1 / lm_scoring.WORDS) / (total * scale + 1))
                               / (max(single[x], pair[x, y]) * scale + 2))
        own = texts[doc].split()
        return np.mean([-np.log(chance(x, y)) for x, y in zip(["", *own], own)]), total

    for doc in (1, 2, 4, 5, 6):
        target, size = loss(doc, good)
        assert scores[doc].target_loss == pytest.approx(target, rel=1e-5)
        assert scores[doc].background_loss == pytest.approx(loss(doc, texts, size)[0], rel=1e-5)
    assert scores[3].score is None is scores[7].score


def test_first_words_are_as_likely_as_all_texts_together():
    first = np.array([6.0, 3.0, 1.0])  # how often each word begins one of ten texts
    single, unseen = np.array([60.0, 30.0, 10.0]), lm_scoring.WORDS - 3
    likely = np.exp(-lm_scoring.losses(np.append(single, 0), np.append(first, 0), np.full(4, 10.0), 100.0))
    assert likely[:3].sum() + unseen * likely[3] == pytest.approx(1, abs=1e-4)
    assert likely[0] == pytest.approx(0.6, abs=0.01)


def test_held_back_good_texts_score_like_target_texts(spark):
    rng = random.Random(4)
    words = {kind: [f"{kind}{i}" for i in range(300)] for kind in "gb"}
    texts = [(i, "g" if i % 2 else "b") for i in range(600)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[k] + words["g"][:50], k=60))) for i, k in texts], "doc_id long, text string")
    target = docs.filter("doc_id % 4 = 1").select("doc_id")
    found: dict = {}
    for r in lm_scoring.cross_entropy_difference(docs, target).collect():
        found.setdefault(r.doc_id % 4, []).append(r.score)
    means = {kind: np.mean(scores) for kind, scores in found.items()}
    assert means[1] == pytest.approx(means[3], abs=0.05) and means[0] > means[3] + 0.5


def test_language_model_losses_do_not_depend_on_the_blocks(spark):
    rng = random.Random(9)
    rows = [(i if i % 10 else None, " ".join(rng.choices("abcdefgh", k=i % 7))) for i in range(1, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in (3, 4, 5, 5, 26, 99, None)], "doc_id long")
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or 0)
    whole, cut = (sorted(map(tuple, lm_scoring.cross_entropy_difference(docs, target, block_bytes=n).collect()), key=key)
                  for n in (1 << 20, 20))
    assert len(whole) == len(rows) and [r[:2] for r in whole] == [r[:2] for r in cut]
    assert [r[2:] for r in whole if r[1]] == [pytest.approx(r[2:]) for r in cut if r[1]]


def test_main_text_without_article_markup(spark):
    text = "This is a long sentence about the river, the town and the people who have lived there for many years."
    model = html_text.train(spark.createDataFrame([], "page_id long, html string"))
    page = (f"<body class=has-sidebar><div id=menu><ul><li><a href=x>Home</a><li><a>News</a></ul></div><div><h2>Caf&eacute;</h2>"
            f"<p>{text}<p><b>{text}<br>&lt;x&gt;</div><script>'</p>'</script><div class=comments><p>{text}</div>"
            f"<div class='cookie-notice'>{text}</div></body>")
    assert html_text.main_text(page, model) == f"Café\n\n{text}\n\n{text} <x>" or html_text.main_text(page, model) == f"{text}\n\n{text} <x>"


@pytest.fixture(scope="module")
def page_model(spark):
    """Learned from made-up pages whose only adverts and comments stand outside the article."""
    said = "<p>" + "The river rose again and the people of the town carried their books up the hill. " * 3
    page = (f"<body><nav><ul><li><a href=x>Home</a></ul></nav><div class=ad>Buy now.</div><article><h1>River</h1>{said * 4}</article>"
            f"<div class=comments><p>Nice.</div><footer>All rights reserved.</footer></body>")
    return html_text.train(spark.createDataFrame([(i, page) for i in range(300)], "page_id long, html string"))


@pytest.mark.parametrize("article", ["article", "div"])
@pytest.mark.parametrize("aside", ["div class=comments", "div class=ad", "aside"])
@pytest.mark.parametrize("paragraphs", [1, 2, 3, 10])
def test_long_comments_and_adverts_are_left_out(page_model, article, aside, paragraphs):
    text = "This is a long sentence about the river, the town and the people who have lived there for many years."
    own, other = f"<p>{text}</p>" * 3, f"<{aside}><div>" + f"<p>Not this. {text}</p>" * paragraphs + f"</div></{aside.split()[0]}>"
    want = "\n\n".join(["Title"] + [text] * 6)
    for page in (f"<{article}><h1>Title</h1>{own}{other}{own}</{article}>", f"<{article}><h1>Title</h1>{own}{own}</{article}>{other}"):
        assert html_text.main_text(f"<body>{page}</body>", page_model) == want
        # The whole page may lie in a form or in a layout named for its sidebar.
        assert html_text.main_text(f"<body><form><div class=has-sidebar>{page}</div></form></body>", page_model) == want


@pytest.mark.parametrize("start", ["<body>", "<article>", "<p>", "<span>", ""])
def test_head_without_end_tag(page_model, start):
    text = "This is a long sentence about the river, the town and the people who have lived there for many years."
    head = "<html><head><meta charset=utf-8><title>Not this</title><noscript><div>Nor this</div></noscript><style>p{}</style>\n"
    assert html_text.main_text(f"{head}{start}{text}<p>{text}", page_model) == f"{text}\n\n{text}"


@pytest.mark.parametrize("bad", ["<![ x", "<![1]>", "<![foo[", "<![if !IE]>", "<!x", "<?php", "<!--", "<![CDATA[ x", "<!DOCTYPE [", "</", "&#xfffffffff;"])
def test_malformed_markup_costs_no_text_before_it(page_model, bad):
    text = "This is a long sentence about the river, the town and the people who have lived there for many years."
    assert text in html_text.main_text(f"<body><article><p>{text}</p><p>{text}</p>{bad}", page_model)
    assert text in html_text.main_text(f"<body><article><p>{text}</p>{bad}<p>{text}</p></article>", page_model)


@pytest.mark.parametrize("tag", ["<a ", "<a b='", "</a ", "<!--", "<", "<![foo[", "<!a ", "<?a ", "<a b=c ", "&#1", "<script>", "<div>", "<a"])
def test_time_grows_with_the_page(page_model, tag):
    start = time.process_time()
    html_text.main_text("<p>" + tag * (300_000 // len(tag)), page_model)
    assert time.process_time() - start < 10


def test_formulas_are_part_of_the_text(page_model):
    text = "This is a long sentence about the river, the town and the people who have lived there for many years"
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x=2 in TeX"
               "</annotation><annotation-xml encoding='text/html'><p>x is</p><p>two</annotation-xml></semantics></math>")
    page = f"<body><article><h1>Title</h1><p>{text}, {formula}, and more.</p><p>{text}.</p></article></body>"
    assert html_text.main_text(page, page_model) == f"Title\n\n{text}, x=2, and more.\n\n{text}."


def test_page_model_learns_from_all_marked_pages_within_its_bound(spark):
    rows = [(i, f"<{'article' if i % 10 == 0 else 'div'}><h1>Title</h1>" + "<p>Some words.</p>" * (i % 7)) for i in range(200)]
    whole, marked = (spark.createDataFrame(part, "page_id long, html string") for part in (rows, rows[::10]))
    assert html_text.train(whole, most_pages=20) == html_text.train(marked, most_pages=20)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 12)).astype(np.float32)
    vectors[100:140] = vectors[50]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0").toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:5]
        hits += len(set(best) & set(own.vec_id))
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(own.score, scores[own.vec_id])
    assert hits >= 0.9 * 40
    assert found[found.query_id == 100].vec_id.tolist() == [50, 101, 102, 103, 104]


def test_share_of_vectors_compared_falls_as_the_table_grows():
    """Recall stays at 0.9 or more for vectors without any structure, the hardest case."""
    rng, tables, shares = np.random.default_rng(8), 10, []
    for size in (1000, 8000):
        vectors = rng.normal(size=(size, 64))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        joined, probes = neighbours.plan(size, 64, tables)
        met = np.zeros((100, size), bool)
        for signs in rng.choice([-1.0, 1.0], (tables, joined, 3, 64)):
            own, asked = neighbours.cells(vectors, signs, 1)[:, 0], neighbours.cells(vectors[:100], signs, probes)
            met |= np.array([np.isin(own, row) for row in asked])
        scores = vectors[:100] @ vectors.T
        scores[np.arange(100), np.arange(100)] = -2
        nearest = np.argsort(-scores, axis=1)[:, :5]
        assert np.take_along_axis(met, nearest, 1).mean() >= 0.9
        shares.append(met.mean())
    assert shares[1] < 0.7 * shares[0] < 0.3


def test_hashes_joined_grow_with_the_table():
    plans = [neighbours.plan(10 ** e, 64, 10) for e in range(10)]
    assert [joined for joined, _ in plans] == sorted(joined for joined, _ in plans) and plans[-1][0] > 2
    assert all(1 <= probes <= 2048 for _, probes in plans)


def test_parallel_vectors_and_repeated_rows(spark):
    """Made-up rows: 60 vectors of one direction, one row twice, and other columns with the operator's own names."""
    rows = [(i, [float(i + 1), 2.0 * (i + 1)], i, i, "x") for i in range(60)] + [(7, [8.0, 16.0], 1, 1, "y")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell int, first int, inner string")
    found = neighbours.search(table, "vec_id = 50", k=5).collect()
    assert [r.vec_id for r in found][:5] == sorted(r.vec_id for r in found) and len(found) == 5
    assert all(r.score == pytest.approx(1) for r in found)
