"""Scores, languages, tokens, personal data, benchmark items and quality on small made-up texts."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from loam.llm import text_scores
from loam.llm.byte_pairs import SPLIT, decode_ids, default_ranks_path, encode_texts, read_ranks
from loam.llm.decontamination import WINDOW, _most_cosine, find_benchmark_items, longest_common_subsequence
from loam.llm.languages import identify_languages
from loam.llm.ppm import MARK, Scorer, Trie, training_strings
from loam.llm.quality import score_quality
from loam.llm.text_scores import score_documents


def trie_of(texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    full = training_strings(data, offsets)
    endings = np.concatenate([full >> np.uint64(8 * k) for k in range(6)])
    return Trie(*np.unique(endings[endings % np.uint64(256) > 0], return_counts=True))


@pytest.mark.parametrize("context", ["", "a", "th", "the", "zq", "xx the t"])
def test_predictions_after_a_context_add_up_to_one(context):
    scorer = Scorer([trie_of(["the cat sat on the mat", "that hat", "a thin cat then sat"])])
    total = 0
    for byte in range(1, 256):  # texts are scored without zero bytes
        at = scorer._look_up(np.frombuffer(bytes([MARK]) + context.encode() + bytes([byte]), np.uint8))
        total += math.exp(scorer.ending[at[-1], 0] + scorer.context[at[-2], 0])
    assert 0.97 < total <= 1.0001


def test_scores_and_word_baseline(make_docs, sentences):
    docs = make_docs(sentences)
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"]
    counts = collections.Counter(w for i, t in enumerate(sentences) if i % 4 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    rows = score_documents(docs, F.col("doc_id") % 4 != 0).collect()
    assert len(rows) == len(sentences)
    for r in rows:
        words = tokens(sentences[r["doc_id"]])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    nothing = score_documents(docs, F.lit(None).cast("boolean")).where("doc_id = 105").first()
    assert nothing["held_out"] and nothing["n_known"] == 0 and nothing["score"] < 0


@pytest.mark.parametrize("in_memory", [1 << 20, 40])
def test_scores_leave_out_no_byte_string(make_docs, sentences, monkeypatch, in_memory):
    monkeypatch.setattr(text_scores, "MAX_STRINGS", in_memory)
    monkeypatch.setattr(text_scores, "GROUP_STRINGS", 500)
    # made up: beside the last text, which repeats one word, the strings of all others are rare
    texts = [*(t or "" for t in sentences), "Zebra quux \u00fcber 42", "the unseen words of the text", "blank " * 400_000]
    learns = [i % 4 != 0 or i == len(texts) - 1 for i in range(len(texts))]
    data = np.frombuffer("".join(texts[:-1]).encode(), np.uint8)
    scorer = Scorer([trie_of([t for t, learned in zip(texts, learns) if learned])])
    wanted = scorer.score(data, np.cumsum([0, *(len(t.encode()) for t in texts[:-1])]))[:, 0] / math.log(10)
    rows = score_documents(make_docs(texts), (F.col("doc_id") % 4 != 0) | (F.col("doc_id") == len(texts) - 1)).collect()
    got = {r["doc_id"]: r["score"] for r in rows}
    assert [got[i] for i in range(len(texts) - 1)] == pytest.approx(wanted.tolist(), rel=1e-5)


def test_languages(make_docs):
    rng = random.Random(1)
    words = {"en": "the and with this that from they house water thing".split(), "de": "und der nicht schön über straße haus wasser ding".split()}
    langs = [("en", "de")[i % 2] for i in range(80)]
    texts = [" ".join(rng.choice(words[lang]) for _ in range(20)) for lang in langs]
    langs += ["en", None, "de", "de"]
    texts += [None, "über straße und haus", "123 ?!", ""]
    rows = {r["doc_id"]: r for r in identify_languages(make_docs(texts, langs), F.col("doc_id") % 4 != 2).collect()}
    assert all(rows[i]["lang_pred"] == langs[i] for i in range(80))
    assert [rows[i]["lang_pred"] for i in range(80, 84)] == ["und", "de", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    assert identify_languages(make_docs(texts[:2]), F.lit(True)).first()["lang_pred"] == "und"


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(make_docs, sentences):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = read_ranks(default_ranks_path())
    encoder = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = [*sentences, "a" * 3000, "<|endoftext|> it's", "漢字 🙂é\u0000", *("".join(rng.choice("ab é漢1 \n'") for _ in range(300)) for _ in range(30))]
    rows = decode_ids(encode_texts(make_docs(texts), ranks), ranks).collect()
    assert {r["doc_id"]: r["token_ids"] for r in rows} == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bytes(r["decoded"]).decode() == (texts[r["doc_id"]] or "") for r in rows)


def fits(kind, found):
    """What a match of a strict pattern must hold beyond its spelling."""
    if kind in ("email", "ip"):
        return kind == "email" or all(int(part) <= 255 for part in found.split("."))
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "phone":
        return 10 <= len(digits) <= 15
    doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
    return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def simple_spans(text):
    """The strict patterns as plain searches."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m[0])]
    return sorted(found, key=lambda x: (x[1], ("email", "ip", "card", "phone").index(x[0])))


def test_benchmark_items_also_when_reworded(spark, make_docs, sentences):
    rng = random.Random(5)
    items = [" ".join(sentences[k].split()[:n]) for k, n in ((50, 30), (51, 25), (52, 12), (53, 30))] + [None, ""]
    reworded = items[1].split()
    for k in (3, 9, 15):
        reworded[k] = "changed"
    host = sentences[20].split()
    texts = [*sentences[:50], " ".join([*host[:15], items[0].upper(), *host[15:]]), " ".join([*host[:9], *reworded, *host[9:]]),
             " ".join([*host, items[2]]), " ".join(rng.sample(items[3].split(), 30)), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(make_docs(texts), benchmark).collect()}
    assert found == {(50, 0), (51, 1), (52, 2)}
    assert find_benchmark_items(make_docs(texts), benchmark.where("false")).count() == 0


def test_windows_are_left_out_by_a_true_bound():
    rng = np.random.default_rng(9)
    for _ in range(300):
        n = int(rng.integers(1, 90))
        place = rng.integers(-3, rng.integers(1, 12), n)
        weight = rng.random(12)[place]
        start = np.arange(0, n, 7)
        end = np.minimum(start + WINDOW, n)
        for a, b, most in zip(start, end, _most_cosine(place, weight, start, end)):
            squares = {p: weight[a:b][place[a:b] == p].sum() ** 2 for p in set(place[a:b].tolist())}
            assert most**2 >= sum(v for p, v in squares.items() if p >= 0) / sum(squares.values())


@pytest.mark.parametrize("changed, least", [(0, 40), (3, 40), (6, 36)])
def test_share_of_reworded_items_that_are_found(spark, make_docs, changed, least):
    """Forty invented items of thirty words, a number of which are replaced in the documents."""
    rng = random.Random(10)
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(3, 9))) for _ in range(3000)]
    items = [[rng.choice(words) for _ in range(30)] for _ in range(40)]
    texts = []
    for item in items:
        item = list(item)
        for k in rng.sample(range(30), changed):
            item[k] = rng.choice(words)
        texts.append(" ".join([*rng.choices(words, k=50), *item, *rng.choices(words, k=50)]))
    texts += [" ".join(rng.choices(words, k=100)) for _ in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(make_docs(texts), benchmark).collect()}
    assert all(a == b for a, b in found) and len(found) >= least


def test_longest_common_subsequence():
    rng = np.random.default_rng(6)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 20)), rng.integers(0, 5, rng.integers(0, 20))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert longest_common_subsequence(a, b) == table[-1, -1]


def test_quality_without_labels(make_docs, sentences):
    good = sentences[:60]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in good[:20]] + [" ".join(w + "$$$" for w in t.split()) for t in good[20:40]]
    bad += [" ".join(w for w in t.split()[:3] for _ in range(30)) for t in good[40:]]
    rows = {r["doc_id"]: r for r in score_quality(make_docs([*good, *bad, None, " "])).collect()}
    assert [i for i in range(120) if rows[i]["keep"] != (i < 60)] == []
    assert rows[120]["quality"] == rows[121]["quality"] == 0
    assert score_quality(make_docs([None])).first()["keep"] is False


def test_quality_without_ids_and_with_repeated_ones(spark, make_docs, sentences):
    docs = make_docs([*sentences, *["## $$ ~~ ## $$ ~~"] * 50])
    known = {r.text: r.quality for r in docs.join(score_quality(docs), "doc_id").collect()}
    for column in (F.lit(None).cast("long"), F.lit(7).cast("long")):
        found = score_quality(docs.withColumn("doc_id", column)).collect()
        assert sorted(r.quality for r in found) == pytest.approx(sorted(known[t] for t in [r.text for r in docs.collect()]))
