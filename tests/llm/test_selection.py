"""Resampling, mixing and spelling variants against plain-Python versions.

All texts here are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shoplake.llm import mixing, resampling, spelling

STEMS = "harbor garden window silver marble lantern thunder meadow compass feather".split()


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source), with odd rows: null and empty texts, no source,
    a repeated row, letters beyond ASCII, a very long text."""
    pick = random.Random(7)

    def misspelt(word):
        at = pick.randrange(len(word))
        return pick.choice([word, word, word, word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "É" + word[at + 1:]])

    texts = [" ".join(misspelt(pick.choice(STEMS)) for _ in range(pick.randrange(1, 60))) for _ in range(300)]
    made = [(i, t, f"s{i % 5}" if i % 11 else None) for i, t in enumerate(texts)]
    return made + [(900, None, "s1"), (901, "", "s2"), (902, "\t \n", "empty"), (903, "Straße × ÷ ÀÉ 123 a_b", "s0"), (3, texts[3], "s3"),
                   (904, "Harbor, " * 5000, "Z"), (905, "one\x00two\x85three", "Z"), (906, "a" * 3000 + " " + "a" * 3001, "é")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, i, "x") for i, t, s in rows], "doc_id long, text string, source string, place long, word string").repartition(5)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_resampling_equals_brute_force(spark, docs, rows):
    target = [(1, "silver marble lantern Silver marble"), (2, None), (3, "")]

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % 10_000 for g in grams]

    held = [(i, *buckets(t)) for i, t, _ in rows]
    s, t = Counter(b for _, _, bs in held for b in bs), Counter(b for _, x in target for b in buckets(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want = []
    for i, words, bs in held:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, bs))
        want.append([i, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[:len(able) * 5 // 100], 1):
        row[4] = place
    got = resampling.resample(docs, spark.createDataFrame(target, "item_id long, text string"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str(tuple(r[:5])) for r in want)
    assert resampling.resample(docs.where("doc_id < 0"), docs).count() == 0


def test_ngrams_of_many_distinct_words():
    """More distinct word pairs times words than 32 bits can number."""
    words = [f"w{i}" for i in range(60_000)]
    for width, (_, buckets) in enumerate(resampling.ngram_buckets(pa.array([" ".join(words)])), 1):
        assert buckets.tolist() == [zlib.crc32(" ".join(words[i:i + width]).encode()) % 10_000 for i in range(len(words) - width + 1)]


def test_mix_meets_targets(docs, rows):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += size(t)
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, total, full = dict(zip(sources, [5, 2, 1] * 9)), sum(sizes.values()), set()
    while True:
        free = sum(w for s, w in weights.items() if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else (total - 3 * sum(sizes[f] for f in full)) * weights[s] / free for s in sources}
        over = {s for s in sources if target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    got = mixing.mix(docs).collect()
    taken, longest = Counter(), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert r.taken == r.copies * r["size"] and abs(r.copies - r.target / max(1, r.source_size)) < 1 + 1e-9 and r.copies <= 3
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r["size"])
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 2 * longest[s] for s in sources)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    assert mixing.mix(docs.where("doc_id < 0")).count() == 0
    assert [r.taken for r in mixing.mix(docs.where("doc_id in (900, 901)")).collect()] == [0, 0]


def near_by_definition(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(docs, rows):
    words = Counter()
    for i, t, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = ascii_lower(run)
            h = zlib.crc32(f"{i}:{run}".encode())
            words[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if near_by_definition(w, v)] for w in words}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = [(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()]
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert any(r[2] not in (r[0], r[1]) for r in want), "some chain of forms has two steps"
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert spelling.spelling_variants(docs.where("doc_id < 0")).count() == 0


def test_near_words_across_tiles(spark):
    pick = random.Random(3)
    words = sorted({"".join(pick.choice("abé") for _ in range(pick.randrange(1, 7))) for _ in range(400)} | {"a" * 500, "a" * 501})
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n long")
    want = {(a, b) for i, a in enumerate(words) for b in words[i + 1:] if near_by_definition(a, b)}
    for tile_words in (5, 4096):
        got = [tuple(sorted((r.a, r.b))) for r in spelling.near_words(table, tile_words).collect()]
        assert len(got) == len(want) and set(got) == want
