"""Operators on whole tables, compared with brute force on small made-up rows."""

import random
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import distinct_documents
from fraudlens.llm.contiguous_shards import assign_shards
from fraudlens.llm.embedding_dedup import similar_embeddings
from fraudlens.llm.graph import components
from fraudlens.llm.host_trust import url_verdicts
from fraudlens.llm.near_dedup import band_shape, near_duplicates, shingle_set
from fraudlens.llm.source_mix import copies_to_take, mixed

DOCS = "doc_id long, text string, source string, id string, size int"


def grouped(ids, links):
    """The smallest id that each id reaches."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 40)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)] + [(500, n) for n in range(501, 700)]
    want = {i: c for i, c in grouped({x for p in links for x in p}, links).items() if any(i in p and p[0] != p[1] for p in links)}
    df = spark.createDataFrame([*links, *links, (7, None)], "a long, b long")
    assert {r.id: r.component_id for r in components(df).collect()} == want
    assert components(df.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "a b", "A b", "same"]
    for _ in range(12):
        base = [f"w{rng.randrange(1000)}" for _ in range(rng.choice([30, 150, 400]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, None, "x", 1) for i, t in enumerate(texts)]
    sets = [set(shingle_set(t, 5).tolist()) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = grouped(range(len(texts)), links)
    # small blocks send the groups through all of their pairs
    for block_rows in (4, 512):
        got = near_duplicates(spark.createDataFrame([*rows, (None, "same", None, None, 1)], DOCS), block_rows=block_rows).collect()
        assert {r.id: r.component_id for r in got if r.id is not None} == want
        assert all(r.kept == (r.id is None or r.id == r.component_id) for r in got)
        assert {r.id: r.n_shingles for r in got if r.id is not None} == {i: len(s) for i, s in enumerate(sets)}
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_the_corpus_keeps_one_of_two_documents_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(204)]
    texts = [" ".join(words), " ".join(words[:-20] + [f"x{i}" for i in range(20)]), " ".join(words[:-30] + [f"y{i}" for i in range(30)])]
    sets = [set(shingle_set(t, 5).tolist()) for t in texts]
    assert 0.8 < len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85 and len(sets[0] & sets[2]) / len(sets[0] | sets[2]) < 0.8
    docs = spark.createDataFrame([(i, t, "a", "x", 1) for i, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in distinct_documents(spark, docs, "").collect()) == [0, 2]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_bands_miss_few_pairs_at_any_threshold(percent):
    bands, rows = band_shape(percent)
    assert bands * rows <= 512 and (1 - (percent / 100) ** rows) ** bands < 1.3e-5


def test_similar_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(8)
    x = [list(map(float, c + rng.normal(size=16) * 0.05)) for c in rng.normal(size=(6, 16)) for _ in range(15)]
    x += [x[0], [2 * v for v in x[1]]]
    bad = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    unit = np.array(x) / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in combinations(range(len(x)), 2) if near[a, b]]
    want = grouped(range(len(x) + len(bad)), links)
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(x + bad)], "vec_id long, embedding array<double>, id string")
    for block_rows in (4, 512):
        got = {r.id: r for r in similar_embeddings(df, block_rows=block_rows).collect()}
        assert {i: r.component_id for i, r in got.items()} == want
        assert [got[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist() and all(got[i].n_links == 0 for i in range(len(x), len(got)))


@pytest.mark.parametrize("hot", [0, 40])
def test_shards_are_as_even_as_whole_groups_allow(spark, hot):
    rng = random.Random(9)
    texts = [f"{i} " + "x" * rng.randrange(300) for i in range(200)] + ["hot" * 200] * hot + [None, "", ""]
    got = assign_shards(spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], DOCS), 4, slot_groups=3).collect()
    where, size, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in got:
        assert where.setdefault(texts[r.id], r.shard) == r.shard and r.size == len(texts[r.id] or "") + 1
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(size) <= max(sum(size) / 4, hot * 601) + 302
    assert assign_shards(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(10)
    rows = [(i, "w " * rng.randrange(1, 30), rng.choice(["a", "a", "a", "a", "a", "b", None]), "x", 1) for i in range(3000)] + [(-1, None, "a", "x", 1), (-2, None, "empty", "x", 1)]
    df = spark.createDataFrame(rows, DOCS)
    got = copies_to_take(df, keep=["source"]).collect()
    total = sum(r.size for r in got)
    sizes, targets, taken = {}, {}, {}
    for r in got:
        sizes[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert r.copies <= 2
    assert sum(sizes.values()) == total and abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    assert targets["b"] == 2 * sizes["b"] and targets[None] == 2 * sizes[None] and targets["empty"] == 0  # small sources fill up
    assert all(abs(taken[s] - t) <= 0.05 * t for s, t in targets.items())
    again = {r.id: r.copies for r in copies_to_take(df).collect()}
    out = mixed(df)
    assert out.columns == df.columns and out.count() == sum(again.values()) and again == {r.id: r.copies for r in got}
    assert mixed(df.limit(0)).count() == 0


def test_url_verdicts(spark):
    link = '<a class="x" href="https://{}/p">'.format
    pages = [
        (1, "https://News.Good.org/a?x#y", link("friend.net") * 2),
        (2, "http://friend.net/", None),
        (3, "http://farm.net/x", link("casino.net")),
        (4, "http://casino.net#top", ""),
        (5, "http://a.good.org/bad/1", ""),
        (6, None, None),
        (7, "no url", "x"),
        (8, "http://other.net", "<a href='/local'>"),
    ]
    df = spark.createDataFrame([(*p, "clash") for p in pages], "page_id int, url string, html string, host string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_verdicts(df, [("allow", "org/"), ("block", "good.org/bad/")]).collect()}
    assert got == {
        1: ("news.good.org", "/a", "org/", "allow"),
        2: ("friend.net", "/", None, "allow"),
        3: ("farm.net", "/x", None, "block"),  # links to a blocked host
        4: ("casino.net", "", None, "block"),
        5: ("a.good.org", "/bad/1", "good.org/bad/", "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("other.net", "", None, "allow"),
    }
    assert url_verdicts(df.limit(0), []).count() == 0


def test_a_blocked_host_taints_all_that_live_on_links_to_it(spark):
    links = lambda *hosts: "".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    farms = [(i, f"http://farm{i}.net/", links("casino.net")) for i in range(40)]
    other = [(100, "http://news.net/", links("casino.net", *(f"site{i}.net" for i in range(20)))), (101, "http://second.net/", links("farm1.net", "farm2.net"))]
    df = spark.createDataFrame(farms + other, "page_id int, url string, html string")
    got = {r.id: r.verdict for r in url_verdicts(df, []).collect()}
    assert got == {**{i: "block" for i in range(40)}, 100: "allow", 101: "block"}


def test_unwanted_hosts_are_known_by_common_words(spark):
    hosts = {"bestpoker.net": "block", "www.warez7.org": "block", "my-bets.com": "block", "alphabets.com": "allow", "essex.org": "allow", "threads.net": "allow"}
    df = spark.createDataFrame([(h, f"http://{h}/", "") for h in hosts], "page_id string, url string, html string")
    assert {r.id: r.verdict for r in url_verdicts(df, []).collect()} == hosts
