"""Conversation repair, whitening and repeated passages, each against a plain version.

All turns and texts below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fraudlens.llm import embedding_whitening as whitening
from fraudlens.llm import repeated_spans as spans
from fraudlens.llm import turn_repair as repair
from fraudlens.llm.host_trust import spread
from fraudlens.llm.line_blocks import main_text
from fraudlens.llm.near_dedup import _likely_among, near_duplicates

from corpus_pipeline import distinct_documents


def best_edits(codes, most_inserts=3):
    """Least cost and edits from trying all."""
    found = []

    def go(at, state, cost, edits, inserts):
        if found and cost > min(found)[0]:
            return
        if at == len(codes) and state in (repair.NOTHING, repair.ASSISTANT):
            found.append((cost, edits))
        steps = repair._row_edits(codes[at]) if at < len(codes) else []
        for before, after, more, edit in [*steps, *(repair.INSERTS if inserts else [])]:
            if before == state:
                go(at + (edit != "I"), after, cost + more, edits + edit, inserts - (edit == "I"))

    go(0, repair.NOTHING, 0, "", most_inserts)
    return min(found)


def test_cheapest_edits_equal_a_search_of_all():
    rng = random.Random(1)
    for _ in range(200):
        codes = "".join(rng.choice("suaxSUAX-") for _ in range(rng.randint(0, 6)))
        ends = (repair.NOTHING, repair.ASSISTANT)
        assert min(repair._onwards({repair.NOTHING: (0, "")}, codes, ends).values()) == best_edits(codes)
        cut = rng.randint(0, len(codes))  # long conversations are searched piece by piece
        half = repair._onwards({repair.NOTHING: (0, "")}, codes[:cut], range(4))
        assert min(repair._onwards(half, codes[cut:], ends).values()) == best_edits(codes)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 5, "user", "Cut o"), (1, None, "system", "Be kind."),
        (2, 0, "user", " "), (3, 0, "user", "One."), (3, 1, "user", "Two."), (4, 0, None, None), (None, 0, "user", "Alone."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, conv string")
    plans = repair.repair_plans(turns)
    assert {tuple(r) for r in plans.collect()} == {
        ("1", 3, 0, 1, 1, 1, 4, "KKKDD"), ("2", 0, 1, 0, 0, 0, 2, "D"), ("3", 0, 0, 0, 0, 1, 1, "KR"), ("4", 0, 1, 0, 0, 0, 2, "D"), (None, 0, 0, 0, 0, 0, 2, "D"),
    }
    after = [(r.edit, r.role, r.text) for r in repair.repaired(turns, plans).collect() if r.conv == "3"]
    assert after == [("K", "user", "One."), ("R", "assistant", "Two.")]
    report = repair.repair_report(turns.limit(0), turns)
    assert {(r.conv_id, r.cost, r.audit) for r in report.collect()} == {(k, 0, "") for k in (1, 2, 3, 4, None)}


@pytest.mark.parametrize("values", [(5, 4, 3, 2, 1), (3, 3 - 1e-9, 1, 1, 0.5), (1, 1, 1, 1, 0)])
def test_eigenvectors_are_exact_for_clusters_too(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(5, 5)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, values, atol=1e-14) and np.allclose(matrix @ vectors, vectors * found, atol=1e-14)
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-14)


def test_whitened_components(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = [(k, v, "x") for k, v in enumerate([*vectors, *vectors[:30], *odd])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, n string")
    found = whitening.whitened_components(df).toPandas()
    x = np.floor(256 * np.array(vectors)).astype(int)
    spread_ = np.cov(x.T, bias=True)
    values, basis = np.linalg.eigh(spread_)
    assert sorted(found.vec_id.unique()) == list(range(110)) and set(found.n) == {80} and found.identity_error.max() < 1e-9
    for k in (0, 5, 85):
        mine = found[found.vec_id == k].sort_values("component")
        v = x[k % 80]
        want = (v - x.mean(0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(mine.whitened), np.abs(want)) and np.allclose(mine.explained, values[::-1][:4] / values.sum())
        assert set(mine.deviation) == {int(((80 * v - x.sum(0)) ** 2).sum())}
    assert whitening.whitened_components(df.limit(0)).count() == 0


@pytest.mark.parametrize("merged", [256, 2])
def test_repeated_passages_equal_a_search_of_all(spark, monkeypatch, merged):
    monkeypatch.setattr(spans, "MERGED", merged)
    rng = random.Random(3)
    some = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    texts = [None, "", "x" * 900, "é" * 500, "abc" * 300, *(some("ab c", 500) for _ in range(15))]
    shared = some("abcdef gh", 700)
    texts += [some("xyz", rng.randint(0, 300)) + shared[rng.randint(0, 200) : rng.randint(450, 700)] + some("xyz", rng.randint(0, 300)) for _ in range(30)]
    texts += [texts[10], texts[10] + "!"]
    places, raw = {}, [(t or "").encode() for t in texts]
    for k, t in enumerate(raw):
        for at in range(len(t) - 399):
            places.setdefault(t[at : at + 400], []).append((k, at))
    gone = [np.zeros(len(t), bool) for t in raw]
    for where in places.values():
        for k, at in where if len(where) > 1 else ():
            gone[k][at : at + 400] = True
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, spans string").repartition(4)
    found = {r.id: bytes(r.rest) for r in spans.without_repeats(df).collect()}
    assert found == {k: bytes(np.frombuffer(t, np.uint8)[~g]) for k, (t, g) in enumerate(zip(raw, gone))}


def test_texts_are_searched_in_small_portions():
    """However many texts Spark hands over at once, few of them are searched together."""
    texts = [bytes([65 + k % 26]) * (spans.HELD_BYTES * size // 10) for k, size in enumerate([4, 4, 4, 25, 1, 0, 9])]
    portions = list(spans._portions(pa.array(texts, pa.binary())))
    assert [first for first, _ in portions] == [0, 2, 3, 4]
    assert [text for _, portion in portions for text in portion] == texts
    assert all(len(portion) == 1 or sum(map(len, portion)) <= spans.HELD_BYTES for _, portion in portions)


def test_texts_that_share_an_id_are_grouped_apart(spark):
    rng = random.Random(8)
    a, b = ([f"{k}{rng.randrange(10**6)}" for _ in range(300)] for k in "ab")
    near = lambda words: " ".join([*words[:-2], "x", "y"])
    rows = [(0, " ".join(a)), (5, near(a)), (5, " ".join(b)), (7, near(b))]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((r.id, r.component_id, r.kept) for r in near_duplicates(docs).collect()) == [(0, 0, True), (5, 0, False), (5, 5, True), (7, 5, False)]
    assert {(r.doc_id, r.text) for r in distinct_documents(spark, docs, "").collect()} == {rows[0], rows[2]}


@pytest.mark.parametrize("layout", ['div class="site has-sidebar"', 'div id="content" class="no-sidebar"', 'article class="post comments-open"', 'form id="aspnetForm"'])
def test_a_part_around_the_whole_text_is_not_dropped(layout):
    text = [f"{'Some words of a long paragraph. ' * 5}{k}" for k in range(3)]
    page = f"<{layout}><nav><a href='/'>Home</a></nav>{''.join(f'<p>{t}</p>' for t in text)}<div class='comments'>{'A reader writes. ' * 9}</div></{layout.split()[0]}>"
    assert main_text(page) == "\n".join(text)


def test_distrust_is_how_often_a_surfer_ends_at_blocked_hosts(spark):
    rng = random.Random(9)
    hosts = [f"h{k}" for k in range(9)]
    links = {(a, b): rng.randint(1, 4) for a in hosts for b in hosts if a != b and rng.random() < 0.3}
    seeds = ["h0", "h1"]
    score = {h: 0.15 * (h in seeds) for h in hosts}
    for _ in range(200):  # follow a link with 85%, in proportion to pages; stop at a seed
        total = {h: sum(n for (a, _), n in links.items() if a == h) for h in hosts}
        score = {h: 0.15 if h in seeds else 0.85 * sum(n / total[h] * score[b] for (a, b), n in links.items() if a == h) for h in hosts}
    found = spread(spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, pages long"),
                   spark.createDataFrame([("distrust", s) for s in seeds], "kind string, host string"), tolerance=1e-9, steps=200)
    assert {r.host: pytest.approx(r.score, abs=1e-6) for r in found.collect()} == {h: s for h, s in score.items() if s > 0}


def test_only_wanted_texts_pass_the_filter_before_their_join(spark):
    texts = spark.range(5000).selectExpr("id", "xxhash64(cast(id as string)) as text_hash")
    passed = {r.id for r in _likely_among(texts, texts.where("id % 50 = 0")).collect()}
    assert passed >= set(range(0, 5000, 50)) and len(passed) < 120
