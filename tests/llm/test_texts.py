"""Operators on texts and pages, on small rows made up for the tests."""

import os
import random
import re
import zlib
from functools import reduce
from html import escape

import numpy as np
import pytest
from pyspark.sql import DataFrame

from fraudlens.llm.adaptive_rules import judged, text_counts
from fraudlens.llm.line_blocks import extracted, main_text
from fraudlens.llm.piece_transducer import PieceTransducer, decoded, default_model, encoded, encoder, normalised
from fraudlens.llm.token_store import Coder, default_tokenizer, read_tokens, word_encoder, write_tokens
from fraudlens.llm.weak_labels import BAD, GOOD, NONE, fit_labellers, scored
from fraudlens.llm.words import repeated_words, word_hashes

DOCS = "doc_id long, text string, lang string, source string, id string"
ODD = [None, "", " \n\t ", "one", "a  b c", "▁x ▁", "x" * 3000, "é漢🎉 <|endoftext|> It's", " ".join(["word"] * 5000)]


def prose(rng, words=120, vocabulary=400):
    """Made-up sentences."""
    out = [f"w{'abcdefghij'[n % 10]}{'klmnopqrst'[n // 10 % 10]}{'uvwxy'[n // 100 % 5]}" for n in (rng.randrange(vocabulary) for _ in range(words))]
    return " ".join(w.capitalize() if i % 12 == 0 else w + "." if i % 12 == 11 else w for i, w in enumerate(out))


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", "en"), columns.get("source", "s"), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_words_are_split_at_ascii_white_space_only():
    for text in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        hashes = word_hashes(text).tolist()
        assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_repeated_words_match_brute_force():
    rng = random.Random(3)
    for n in [0, 1, 2, 3, 4, 5, 30, 200]:
        words = [rng.choice("abcd") for _ in range(n)]
        windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(word_hashes(" ".join(words)), 3) == len(inside)


def test_counts_of_a_text():
    n_words, chars, symbols, dup_lines, repeats, *_ = text_counts("é #a|\nb c\n\n \nb c\nb c \n")
    assert (n_words, chars, symbols, dup_lines) == (8, 10, 2, 1) and repeats == 6
    assert text_counts(None) == text_counts("") == (0,) * 7


def test_adaptive_limits_follow_the_source(spark):
    rng = random.Random(1)
    plain = [prose(rng) for _ in range(60)]
    code = [" ".join(w + "#" for w in prose(rng).split()) for _ in range(60)]
    docs = documents(spark, plain + [code[0], *ODD], source="news").unionByName(documents(spark, code, source="code", lang="en2"))
    rows = judged(docs, keep=["text", "source"]).collect()
    assert len(rows) == docs.count()
    kept = {(r.source, r.text): r.kept for r in rows}
    assert all(kept["news", t] for t in plain) and all(kept["code", t] for t in code)
    assert not kept["news", code[0]] and not any(kept["news", t] for t in ODD)
    assert judged(documents(spark, [])).count() == 0


def test_bad_documents_do_not_set_the_limits(spark):
    rng = random.Random(2)
    plain = [prose(rng) for _ in range(60)]
    bad = [" ".join(w + "#" for w in prose(rng).split()) for _ in range(200)]  # corrupted text made up for the test
    groups = [("one", "mixed", plain + bad[:40]), ("two", "mixed", plain + bad[:40]), ("two", "hot", bad), ("two", "a", plain), ("two", "b", plain)]
    docs = [documents(spark, texts, lang=lang, source=source) for lang, source, texts in groups]
    rows = judged(reduce(DataFrame.unionByName, docs), keep=["text", "lang", "source"]).collect()
    assert len(rows) == sum(len(texts) for *_, texts in groups)
    assert all(r.kept == ("#" not in r.text) for r in rows)


def test_labellers_accuracy_is_recovered():
    rng = np.random.default_rng(0)
    good = rng.random(20000) < 0.8
    votes = np.where(rng.random((20000, 4)) < np.where(good, 0.002, 0.7)[:, None], BAD, GOOD)
    votes[rng.random(votes.shape) < 0.2] = NONE
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    likely, chance, share = fit_labellers([(p.tolist(), int(n)) for p, n in zip(patterns, counts)])
    assert ((likely[which.ravel()] > 0.5) == good).mean() > 0.98
    assert abs(share[0] - 0.8) < 0.02 and np.allclose(chance[1, :, BAD], 0.56, atol=0.04)


def test_scorer_against_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = scored(docs).join(labels.withColumnRenamed("doc_id", "id"), "id").select("kept", "quality").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) / len(rows) > 0.97


def test_scorer_on_odd_and_empty_tables(spark):
    rows = scored(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD) and not any(r.kept for r in rows if r.id < 3)
    assert scored(documents(spark, [])).count() == 0


def test_pieces_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    sp = sentencepiece.SentencePieceProcessor(model_file=default_model())
    rng = random.Random(5)
    texts = [t for t in ODD if t is not None] + ["".join(rng.choice("  \n\tabcdethé漢🎉.,'0\x00") for _ in range(60)) for _ in range(300)]
    with open(default_model(), "rb") as f:
        model = f.read()
    transducer, encode = PieceTransducer(model), encoder(model)[0]
    for text in texts:
        ids = encode(text)
        assert ids.tolist() == sp.encode(text) and transducer.decode(ids) == normalised(text)
    rows = decoded(encoded(documents(spark, [None, "", "a b"])), out_col="back").orderBy("doc_id").collect()
    assert [r.back for r in rows] == [None, "", "a b"] and rows[0].piece_ids is None


def test_tokens_equal_those_of_whole_texts():
    tokenizers = pytest.importorskip("tokenizers")
    with open(default_tokenizer(), encoding="utf-8") as f:
        settings = f.read()
    rng = random.Random(6)
    marks = ["a", "B", "'s", " ", "\n", "\u00a0", "\u0301", "İ", "가", "<|endoftext|>", "<|EndOfText|>", "\x85", "😀", "7"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(30))) for _ in range(700)] + ["word " * 2000]
    ids, sizes = word_encoder(settings)([t.encode() for t in texts])
    whole = [e.ids for e in tokenizers.Tokenizer.from_str(settings).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(w) for w in whole] and ids.tolist() == [i for w in whole for i in w]


def test_coder_round_trip_and_checkpoints():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.geometric(0.01, 300_000), 2000) * 7
    coder = Coder(*(lambda t, n: (t, n.astype(float)))(*np.unique(ids, return_counts=True)))
    for n in (1, 2, 63, 64, 5000, 300_000):
        lanes, payload, marks = coder.encode(ids[:n])
        assert (coder.decode(payload, marks, lanes, n) == ids[:n]).all()
        first, last = n // 2, min(n, n // 2 + 700)
        assert (coder.decode(payload, marks, lanes, n, first, last) == ids[first:last]).all()
    assert len(payload) < 2 * n


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer())
    texts = [*ODD, *ODD, "The END of The end"]
    path = os.path.join(scratch, "tokens")
    write_tokens(documents(spark, texts), path)
    rows = read_tokens(spark, path).orderBy("start").collect()
    want = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]
    assert [r.id for r in rows] == list(range(len(texts))) and [bytes(r.ids) for r in rows] == want
    assert [r.start for r in rows] == [sum(len(w) // 4 for w in want[:i]) for i in range(len(want))]
    assert zlib.crc32(want[0]) == zlib.crc32(np.array([1], "<u4").tobytes())
    write_tokens(documents(spark, []), path + "-empty")
    assert read_tokens(spark, path + "-empty").count() == 0


def test_main_text_of_a_page(spark):
    parts = ["Title & more", "Short.", "A long paragraph. " * 20 + "End"]
    body = "".join(f"<p>{escape(p)}\n" for p in parts)
    junk = '<nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy this now</div>', '<aside>More</aside><section id="comments"><p>Nice read!</section><footer>&copy; us</footer>'
    for page in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div class=content>{body}</div>"):
        html = f'<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">{junk[0]}{page}{junk[1]}</body></html>'
        assert main_text(html) == "\n".join(parts)
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("<p>a&nbsp; b<b>c</b> d<br>e<!-- x --><foo") == "a bc de".replace("de", "d e")
    rows = extracted(spark.createDataFrame([(1, None), (2, "<p>x"), (2, "<p>x")], "page_id int, html string")).collect()
    assert sorted(r.text for r in rows) == ["", "x", "x"]


def test_a_small_article_does_not_hide_the_text_around_it():
    text = [f"Paragraph {i} of the text. " * 12 + "End" for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in text)
    links = "".join(f'<li><a href="/{i}">Other page {i}</a></li>' for i in range(5))
    for tag in ("div", "main"):
        found = main_text(f"<body><ul>{links}</ul><{tag}>{body}</{tag}><article><h3>Read next</h3></article></body>").split("\n")
        assert found[:4] == text and not any("Other" in t for t in found)


def test_long_pages_keep_their_shorter_parts():
    long, closing, short = "A long text. " * 300 + "End", "A closing paragraph. " * 40 + "End", "Goodbye."
    aside, links = "<aside>More</aside>", "<ul>" + "<li><a href='/'>Other page</a>" * 5 + "</ul>"
    for between in (aside, links):
        assert main_text(f"<div><p>{long}</p>{between}<p>{closing}</p>{aside}<p>{short}</p></div>") == "\n".join([long, closing, short])
