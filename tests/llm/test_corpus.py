"""Corpus operators on small made-up rows, against plain versions of what they compute."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from yieldlake.llm import bpe, gru, jobs, lm, mixing, near, quality, repeats, simhash, topk, toxicity, urls
from yieldlake.sources import store

DOCS = "doc_id long, text string, source string, fingerprint string"
rand = random.Random(5)
VOCABULARY = ["".join(rand.choices("abcdefgh", k=rand.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(rand.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, null, empty, and a very long one."""
    long, base, quote = prose(20_000), prose(120), prose(60)
    edited = base.split()
    edited[7] = "changed"
    texts = [base, base, " ".join(edited), f"{prose(40)} {quote} {prose(9)}", f"{prose(5)} {quote}", None, "", "  \n", "One two", "one TWO", long, "é" * 300, "ab" * 400]
    texts += [prose(rand.randint(1, 200)) for _ in range(20)]
    return [(i, t, (None, "x", "y")[i % 3], "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_groups_equal_a_comparison_of_all_pairs(docs, rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t, *_ in rows}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in words.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[b], group[a]
                group = {i: min(old, new) if g in (old, new) else g for i, g in group.items()}
    found = near.groups(docs).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def test_an_original_joins_hundreds_of_copies_that_are_unlike_one_another(spark):
    """Made-up copies, each with 9 of 400 words changed: 80% like the original, about 65% like one another."""
    original = prose(400).split()
    texts = [original]
    for i in range(600):
        changed = set(rand.sample(range(400), 9))
        texts.append([f"new{i}" if k in changed else word for k, word in enumerate(original)])
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts, 1)], "doc_id long, text string").repartition(3)
    assert {r.component_id for r in near.groups(frame).collect()} == {1}


def test_alike_but_unlinked_texts_stay_apart(spark):
    """Made-up forms: 400 texts share 240 of 400 words; each has one near copy, and 30 follow a second original."""
    form = prose(240)
    texts = [f"{form} {' '.join(f'own{i}x{k}' for k in range(160))}" for i in range(400)]
    second = texts[7].split()
    copies = [" ".join(f"new{i}" if k in (i, 90 + i, 180 + i) else w for k, w in enumerate(second)) for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts + [t + " end" for t in texts] + copies)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in near.groups(frame).collect()}
    assert found == {i: i % 400 if i < 800 else 7 for i in range(830)}


def test_members_of_a_large_group_are_not_compared_in_every_tree(spark, monkeypatch):
    """Made-up copies, each with one of 200 words changed: a few comparisons a copy are enough to join them all."""
    written = []
    save = near.materialize
    monkeypatch.setattr(near, "materialize", lambda df, name: written.append((name, save(df, name))) or written[-1][1])
    original = prose(200).split()
    texts = [" ".join(f"new{i}" if k == i % 200 else word for k, word in enumerate(original)) for i in range(600)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {r.component_id for r in near.groups(frame).collect()} == {0}
    assert sum(df.count() for name, df in written if name == "neighbours") < 10 * len(texts)


def test_texts_to_be_compared_reach_python_a_few_megabytes_at_a_time(spark, docs, monkeypatch):
    long = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("some words "), 5_000).alias("text"))

    def largest() -> int:
        sizes = long.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches), "size long")
        return sizes.agg(F.max("size")).first()[0]

    save, seen = near.materialize, {}

    def noted(frame, name):
        if name in ("signatures", "links"):
            seen[name] = largest()
        return save(frame, name)

    monkeypatch.setattr(near, "materialize", noted)
    near.groups(docs)
    assert set(seen) == {"signatures", "links"} and max(seen.values()) < 2 * store.BATCH < largest()


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages_equal_a_search_for_every_string(docs, rows, keep_first, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    seen: dict[bytes, list] = {}
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    for i, t in texts.items():
        for p in range(len(t) - 199):
            seen.setdefault(t[p : p + 200], []).append((i, p))
    expected = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - 199):
            places = seen[t[p : p + 200]]
            if len(places) > 1 and not (keep_first and places[0] == (i, p)):
                gone[p : p + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected[i] = (len(t), len(t) - len(kept), len([s for s in bytes(gone).split(b"\0") if s]), kept)
    found = repeats.remove(docs, keep_first=keep_first).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_mix_reaches_targets_within_three_readings(docs, spark):
    taken = mixing.taken(docs)
    found = taken.collect()
    assert sorted(found) == sorted(mixing.taken(docs.repartition(5)).collect())
    assert len(found) == docs.count() and all(r.taken <= 3 * r.size for r in found)
    by_target: dict[float, int] = {}
    for r in found:
        by_target[r.target] = by_target.get(r.target, 0) + r.taken
    assert all(abs(words - target) <= max(1, 0.02 * target) for target, words in by_target.items())
    assert sum(by_target) == pytest.approx(sum(r.size for r in found))
    assert mixing.taken(docs.limit(0)).count() == 0


def test_small_sources_reach_their_targets_in_a_large_mix(spark):
    sizes = [(0, "large", 2_000_000, "=large")] + [(i, f"s{i}", 30, f"=s{i}") for i in range(1, 41)]
    frame = spark.createDataFrame(sizes, "doc_id long, source string, size long, stream string")
    pieces = mixing.mix(frame, mixing.targets(frame, lambda place: place * 0 + 1)).where("doc_id > 0").collect()
    taken = {i: sum(r.words for r in pieces if r.doc_id == i) for i in range(1, 41)}
    assert set(taken.values()) == {90} and len({r.slot for r in pieces}) == 40


def test_token_ids_equal_the_tokenizer_library(docs, rows):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, jobs.rank_file().read_bytes().splitlines())}
    library = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, jobs.rank_file()), jobs.rank_file()).collect():
        text = rows[r.doc_id][1] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and r.n_tokens == len(r.ids) // 4


def test_edited_copies_are_built_in_id_order_and_recognised(docs, rows):
    found = {r.doc_id: r for r in simhash.edited_likeness(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[0].fingerprint == found[1].fingerprint and found[0].near_next == 1
    assert found[10].near_edited > 0.5 > found[10].near_next


def test_all_fingerprints_within_the_radius_are_found(spark):
    prints = [rand.getrandbits(128) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rand.sample(range(128), k % 5)) for k, p in enumerate(prints)]
    texts = sorted({f"{p:032x}" for p in prints})
    expected = {(a, b) for a in texts for b in texts if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 3}
    found = simhash.within(spark.createDataFrame([(t,) for t in texts], "fingerprint string")).collect()
    assert {(r.left, r.right) for r in found} == expected and expected


def test_top_k_equals_a_full_sort(spark):
    values = np.random.default_rng(3).integers(-9, 9, (300, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(900, None)], "vec_id long, vector array<long>")
    found = topk.top(frame.where("vec_id % 50 = 0"), frame, k=4, block=64).collect()
    expected = set()
    for q in range(0, 300, 50):
        order = sorted((-int(values[q] @ values[i]), i) for i in range(300) if i != q)[:4]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected


def test_top_k_sends_no_blocks_whole_to_all_tasks(spark, scratch):
    spark.range(300).selectExpr("id as vec_id", "array(id % 7, id % 5) as vector").write.parquet(f"{scratch}/vectors")
    frame = spark.read.parquet(f"{scratch}/vectors")
    found = topk.top(frame.where("vec_id % 50 = 0"), frame, block=16)
    assert found.count() == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_longest_url_rule_decides(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/en/1"), urls.Rule("block", "example.org", "/en/")]
    cases = [
        ("http://A.Example.org/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    assert [tuple(r)[1:] for r in urls.judge(pages, rules).orderBy("page_id").collect()] == [c[1:] for c in cases]


def test_classifiers_tell_held_out_rows_apart(spark):
    """Made-up texts: poor ones end words in signs, toxic ones hold insults."""
    out = []
    for i in range(400):
        text, poor, toxic = prose(60), i % 4 == 0, i % 3 == 0
        if toxic:
            text = " ".join([*text.split()[:30], "idiot", "you", "scum", *text.split()[30:]])
        out.append((i, text.replace(" ", "%%% ") if poor else text, int(not poor), int(toxic)))
    frame = spark.createDataFrame(out + [(900, None, None, None)], "doc_id long, text string, quality int, toxic int")
    train = frame.where("doc_id % 5 > 0").drop("text")
    docs = frame.select("doc_id", "text")
    kept = {r.doc_id: r.kept for r in quality.score(docs, quality.learn(docs, jobs.quality_ratings(train))).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, train)).collect()}
    held_out = out[::5]
    assert np.mean([kept[i] == bool(q) for i, _, q, _ in held_out]) > 0.95
    assert np.mean([(toxic[i] >= 0.5) == bool(t) for i, _, _, t in held_out]) > 0.95
    assert len(kept) == len(toxic) == 401


def test_scoring_segments_are_maximal():
    assert toxicity.segments([0, 1, 10], [2.0, 1.0, 3.0], -1.0) == [(0, 2, 3.0), (10, 11, 3.0)]
    assert toxicity.segments([0, 2], [3.0, 3.0], -1.0) == [(0, 3, 5.0)]
    assert toxicity.segments([], [], -1.0) == []


def test_network_probabilities_add_up_and_training_helps():
    weights, counts = gru.start(), np.array([3])
    total = sum(np.exp(gru.likelihood(weights, np.array([7, 9, u]), counts, 0)[2]) for u in range(gru.UNITS))
    assert total == pytest.approx(1, abs=1e-4)
    units = np.tile([1, 2, 3, 4, 5], 2000)
    trainer = gru.Trainer(weights, 0.01)
    for _ in range(100):
        trainer.learn(units, np.full(200, 50), 0)
    assert gru.likelihood(trainer.w, units, np.full(200, 50), 0).mean() > -1


def test_language_model_counts_all_words(docs, rows):
    model, words = lm.learn(docs)
    found = lm.score(docs, model, words).collect()
    assert len(found) == len(rows) and model.total == sum(len((t or "").split()) + 1 for _, t, *_ in rows)
    assert all(r.n_known == r.n_tokens == len((rows[r.doc_id][1] or "").split()) + 1 and r.score < 0 for r in found)
