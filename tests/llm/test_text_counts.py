"""Token alignment, phrases and quality rules on small made-up texts, against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from yieldlake.llm import align, phrases, quotient, rules

WORD = r"[^\x20\x09-\x0D]+"
#: Columns named like those the operators make, which must not get in their way.
CLASHING = ["row", "pair", "count", "slice", "words", "codes", "shard", "n_words", "kept"]
rand = random.Random(11)


def prose(words: int, kinds: int = 60) -> str:
    return " ".join(f"{'ab' * (k % 4)}{chr(97 + k % 26)}{k}" for k in rand.choices(range(kinds), k=words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, repeated lines, other scripts, marks that tokenizers alter, and a long one."""
    page = "The first line\n\nSame line\nSame line\n  \nSame line\r\nlast"
    odd = [None, "", "   \n", "a", "a a a", "a a a a", page, page, "▁already marked", "<s>tags</s> <|endoftext|>", "preço é 5% | 3 * 4 <b>", "日本語のテキスト。Ünïcode 🙂🙂", "tabs\t\tand\x0bfeeds\x0c", " leading", "Stop. And, GO: on! and go"]
    return odd + [prose(rand.randint(1, 150)) for _ in range(20)] + [prose(9_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 5 else i, t, (None, "pt", "und", "en")[i % 4], *"x" * len(CLASHING)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)).repartition(3)


@pytest.fixture(scope="module")
def vocabularies() -> tuple[Path, Path]:
    folder = Path(os.environ["TOKENIZER_DIR"])
    return folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model"


def _spans(ids, spelled):
    at = 0
    for i in ids:
        yield at, at + len(spelled(i)), i
        at += len(spelled(i))


def test_alignment_equals_comparing_all_token_spans(docs, texts, vocabularies):
    a, b = tokenizers.Tokenizer.from_file(str(vocabularies[0])), sentencepiece.SentencePieceProcessor(model_file=str(vocabularies[1]))
    a.encode_special_tokens = True
    letters = align.byte_letters()
    spell_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    links, digests, sizes = [], [], []
    for text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        plain = b" " + (text or "").encode()
        if not text or any(b"".join(map(s, i)) != plain for s, i in zip((spell_a, spell_b), ids, strict=True)):
            ids = [[], []]
        left, right = list(_spans(ids[0], spell_a)), list(_spans(ids[1], spell_b))
        links.append([(i, j) for s, e, i in left[:2000] for t, f, j in right if s < f and t < e] if len(left) < 2000 else None)
        cuts = sorted({e for _, e, _ in left} & {e for _, e, _ in right})
        groups = [
            "|".join(",".join(str(i) for s, e, i in side if low <= s < high) for side in (left, right))
            for low, high in zip([0, *cuts], cuts)
        ] if len(left) < 2000 else None
        digests.append(groups)
        sizes.append((len(left), len(right), len(cuts)))
    assert sizes[8] == (0, 0, 0) and sizes[9][0] > 0  # a literal piece mark is altered, tags are plain text

    short = docs.where("length(text) < 5000 or text is null")
    found = {r.doc_id: r for r in align.compare(short, *vocabularies).collect()}
    known = [i for i, x in enumerate(links) if x is not None]
    assert len(known) == short.count() == len(found)
    corpus = Counter(pair for i in known for pair in links[i])
    best = defaultdict(int)
    for (_, j), n in corpus.items():
        best[j] = max(best[j], n)
    for i in known:
        digest = hashlib.sha256(";".join(digests[i]).encode()).hexdigest() if digests[i] else ""
        counts = (sum(corpus[p] == best[p[1]] for p in links[i]), sum(corpus[p] for p in links[i]))
        assert tuple(found[None if i == 5 else i]) == (None if i == 5 else i, *sizes[i], len(links[i]), *counts, digest)
    whole = {r.doc_id: r for r in align.alignments(docs, *vocabularies).collect()}
    last = len(texts) - 1
    assert (whole[last].n_a, whole[last].n_b, whole[last].n_groups) == sizes[last]
    assert whole[last].n_links == sum(p.links for p in whole[last].pairs) == sum(sizes[last][:2]) - sizes[last][2]


@pytest.mark.parametrize("bits, step", [(6, 1), (19, 13_000), (32, 100_000_000)])
def test_word_sequences_survive_packing_and_merging(bits, step):
    ids = np.random.default_rng(3).integers(0, 40, 5000).astype(np.uint32) * np.uint32(step)
    plain = Counter()
    for part in (ids[:2500], ids[2500:]):
        for k in (2, 3):
            plain.update(g + (0,) * (3 - k) for g in zip(*(part[i:].tolist() for i in range(k))) if all(g))
    halves = [quotient.counted(part, bits) for part in (ids[:2500], ids[2500:])]
    packed = [(shard, quotient.pack(part)) for half in halves for shard, part in quotient.parts(half, 7, bits)]
    assert {shard for shard, _ in packed} == set(range(7))
    whole = quotient.merged([quotient.unpack(*p) for _, p in packed], bits)
    words = quotient.restored(whole.quotients, whole.remainders, bits)
    assert {tuple(map(int, w)): int(n) for *w, n in zip(*words, whole.counts, strict=True)} == plain


@pytest.mark.parametrize("least, best", [(3, 25), (10, 2000)])
def test_phrases_equal_counting_every_sequence(docs, texts, least, best, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 500)
    seen, size = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for i, text in enumerate(texts):
        lang = ("und", "pt", "und", "en")[i % 4]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for k in (1, 2, 3):
                seen[lang].update(zip(*(words[j:] for j in range(k))))
    expected = []
    for lang, counts in seen.items():
        frequent = {g: n for g, n in counts.items() if len(g) > 1 and n >= least}
        covered = {part for g, n in frequent.items() if len(g) == 3 for part in (g[:2], g[1:]) if 100 * n >= 50 * counts[part]}
        rows = []
        for g, n in frequent.items():
            if g not in covered:
                score, k = min((10**6 * n * n // (counts[g[:k]] * counts[g[k:]]), k) for k in range(1, len(g)))
                rows.append((-score, -n, " ".join(g), counts[g[:k]], counts[g[k:]]))
        expected += [(lang, i, phrase, -n, l, r, size[lang], -s) for i, (s, n, phrase, l, r) in enumerate(sorted(rows)[:best], 1)]
    found = phrases.collocations(docs, least, best).collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)


def test_rule_counts_equal_plain_counting(docs, texts):
    found = {r.doc_id: r for r in rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        windows = list(zip(words, words[1:], words[2:]))
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 5000 else None
        r = found[None if i == 5 else i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        if again is not None:
            assert r.n_repeat_words == len(again)
            assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_compression_bands_reject_repetition_and_noise(spark):
    """Made-up noise and repetition that pass the word rules; the prose is long enough for several chunks."""
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/"
    clean = " ".join(prose(12, 3000).capitalize() + "." for _ in range(400))
    noise = " ".join("".join(rand.choices(letters, k=60)) for _ in range(300))
    numbered = "\n".join(f"item {i} of the same list follows here" for i in range(900))
    texts = [clean, noise, numbered, clean[:9000] + noise, prose(80, 3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in rules.judge(rows).collect()}
    assert [found[i].kept for i in range(5)] == [True, False, False, False, True]
    assert not found[1].base_failed and not found[3].base_failed


def test_empty_tables_give_no_rows(docs, vocabularies):
    none = docs.limit(0)
    assert rules.judge(none).count() == phrases.collocations(none).count() == align.compare(none, *vocabularies).count() == 0
