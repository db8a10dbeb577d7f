"""Phrases, host reputation and hard negatives against brute-force versions, on rows made up for these tests."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakeward.llm import hosts, negatives, phrases

FAR = float("inf")


def _strongest(rows, longest=3, threshold=10, share=50, top=2000):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, n in counts.items():
        several = {p: a for p, a in n.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:j] for p, a in several.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= share * n[p[i:j]]}
        scored = []
        for p, a in several.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["new", "York", "CITY", "of", "the", "Élan", "日本", "a\x0bb", "x" * 50, "don't", *(f"w{i}" for i in range(40))]
    say = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "]) for _ in range(n))
    rows = [(say(rng.randrange(80)), rng.choice(["en", "en", "en", "de", None])) for _ in range(150)]
    return rows + [(None, "en"), ("", None), (" ,. ", "fr"), ("new york city " * 3000, "en"), ("new york city", "und")] + [("of the new york", "de")] * 12


@pytest.mark.parametrize("options", [{}, {"longest": 4, "threshold": 3, "share": 80, "top": 50}])
def test_phrases(spark, texts, options):
    rows = [(text, lang, 1, "x") for text, lang in texts]
    docs = spark.createDataFrame(rows, "text string, lang string, n int, phrase string").repartition(5)
    found = phrases.phrases(docs, **options)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _strongest(texts, **options)


def test_phrases_of_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.phrases(docs).collect() == []


def test_summary_keeps_everything_frequent():
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.zipf(1.3, 40_000), np.repeat(np.arange(10**6, 10**6 + 50), 20)]) % 10**7
    rng.shuffle(values)
    true, threshold = Counter(values.tolist()), 20
    summary = phrases.Summary(len(values) // threshold + 1)
    for part in np.array_split(values, 37):
        summary.add(*(x.astype(t) for x, t in zip(np.unique(part, return_counts=True), (np.uint32, np.int64))))
    kept = set(summary.reaching(threshold).tolist())
    assert {v for v, n in true.items() if n >= threshold} <= kept
    assert summary.lost < threshold and len(kept) <= summary.capacity < len(true)
    small = phrases.Summary(100)
    small.add(np.arange(5000, dtype=np.uint32), np.arange(5000) % 7)
    small.merge()
    assert len(small.hashes[0]) <= 100


RULES = [hosts.Rule("allow", "com"), hosts.Rule("block", "a.com", "/en/"), hosts.Rule("allow", "www.a.com", "/en/")]
URLS = {
    "http://A.com/en/x?y": ("a.com", "/en/x", "a.com/en/", "block"),
    "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
    "https://xa.com/en/#top": ("xa.com", "/en/", "com/", "allow"),
    "https://b.org?u=http://a.com/en/": ("b.org", "", None, "allow"),
    "http://a.com": ("a.com", "", None, "allow"),
    "http://É.Com:80/\n/z": ("É.com:80", "/\n/z", None, "allow"),
    "a.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_urls_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "h", None) for i, u in enumerate(URLS)], "page_id long, url string, host string, share double")
    outcomes = spark.createDataFrame([], "page_id long, bad boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.url_verdicts(pages, outcomes, RULES).collect()}
    assert found == dict(enumerate(URLS.values()))


def test_host_suffixes(spark):
    names = {"a.b.co.uk:80": ("co.uk", "b.co.uk"), "www.x.com": ("com", "x.com"), "co.uk": ("uk", "co.uk"), "com": ("com", "com"), "10.0.0.1": ("", "10.0.0.1"), "": ("", "")}
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", *[c.alias(k) for k, c in hosts.suffix_and_domain(F.col("name")).items()])
    assert {r.name: (r.suffix, r.domain) for r in rows.collect()} == names


def _shares(counts):
    """Posterior share and weight per host, level by level, from {(suffix, domain, host): (pages, bad)}."""
    priors = {(): (sum(b for _, b in counts.values()) + 0.5) / (sum(n for n, _ in counts.values()) + 1)}
    for size in (1, 2, 3):
        groups = defaultdict(lambda: [0, 0])
        for key, (n, b) in counts.items():
            groups[key[:size]][0] += n
            groups[key[:size]][1] += b
        above = 0, 0
        for key, (n, b) in groups.items():
            p = priors[key[:-1]]
            if n:
                above = above[0] + n * (b / n - p) ** 2 - p * (1 - p), above[1] + p * (1 - p) * (n - 1)
        prior = 1 / min(max(above[0] / above[1] if above[1] else 0, 1 / 1001), 0.5) - 1
        weights = {key: n + prior for key, (n, b) in groups.items()}
        priors |= {key: (b + prior * priors[key[:-1]]) / weights[key] for key, (n, b) in groups.items()}
    return {key[-1]: (priors[key], weights[key]) for key in counts}


def test_reputation(spark):
    rng, pages, outcomes, counts = random.Random(2), [], [], {}
    for d in range(12):
        for h in range(4):
            host, bad = f"h{h}.d{d}.{'net' if d % 2 else 'org'}", 0.9 if d < 3 else 0.1
            drawn = [rng.random() < bad for _ in range(rng.choice([0, 3, 40]))]
            counts[host.split(".", 2)[2], host.split(".", 1)[1], host] = len(drawn), sum(drawn)
            for x in [*drawn, None]:
                pages.append((len(pages), f"http://{host}/"))
                outcomes.append((len(outcomes), x))
    pages, outcomes = spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes + [(-5, True), (None, True)], "page_id long, bad boolean")
    want = _shares(counts)
    found = hosts.host_reputation(pages, outcomes, z=1.5).collect()
    assert len(found) == len(want)
    for r in found:
        share, weight = want[r.host]
        assert r.share == pytest.approx(share) and r.bound == pytest.approx(share - 1.5 * math.sqrt(share * (1 - share) / (weight + 1)))
    verdicts = {(r.host, r.verdict) for r in hosts.url_verdicts(pages, outcomes, []).collect()}
    assert len(verdicts) == len(want)
    assert {d for h, v in verdicts if v == "block" for d in [h.split(".")[1]]} == {"d0", "d1", "d2"}


def _mined(rows, every, count, kept, least, most):
    one = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, list(vector)
            one[i] = min(one.get(i, row), row)
    vectors = {i: [min(max(math.floor(256 * x), -(1 << 25)), 1 << 25) for x in v] for i, (_, v) in one.items()}
    score = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    for a in one:
        if a % every == 0:
            ranked = sorted((-score(a, b), b) for b in one if b != a)
            for p, positive in [x for x in ranked if one[x[1]][0] == one[a][0]][:count]:
                near = [(n, b) for n, b in ranked if one[b][0] != one[a][0] and least * -p <= 100 * -n <= most * -p]
                yield from ((a, positive, i, b, -p, -n) for i, (n, b) in enumerate(near[:kept], 1))


@pytest.mark.parametrize("tile", [negatives.TILE, 7])
def test_hard_negatives(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(k), [float(x) for x in np.float32(centres[k] + rng.normal(size=5) / 4)]) for i, k in enumerate(rng.integers(0, 6, 1400))]
    rows = [(i, (k + 1) % 6 if i % 7 == 0 else k, v) for i, k, v in rows]
    rows += [(5000 + i, i % 3, [1.0, 1.0, 1.0, 1.0, 1.0]) for i in range(700)]
    rows += [(20, 1, [9.0] * 5), (40, 9, [1.0, 2.0]), (41, 9, []), (7000, None, [1.0]), (7020, 1, None), (7040, 1, [None, 1.0]), (7060, 1, [FAR]), (7080, 1, [float("nan")]),
             (None, 1, [1.0]), (7100, 2, [3e6, 1.0]), (7120, 77, [1.0] * 5), (-20, 1, [-1.0] * 5)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, label int, embedding array<float>, score int, tile string").repartition(3)
    found = negatives.hard_negatives(table, every=20, positives=3, negatives=4, least=70, most=99)
    assert sorted(map(tuple, found.collect())) == sorted(_mined(rows, 20, 3, 4, 70, 99))


def test_hard_negatives_of_nothing(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).collect() == []


def test_zone_maps_bound_scores_and_spare_blocks():
    rng = np.random.default_rng(5)
    anchors, rows = rng.integers(-99, 99, (20, 6)), rng.integers(-20, 60, (50, 6))
    low, high = negatives.score_bounds(anchors, rows.min(0)[None], rows.max(0)[None])
    scores = anchors @ rows.T
    assert (low[:, 0] <= scores.min(1)).all() and (high[:, 0] >= scores.max(1)).all()


def test_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = [k.tobytes() for k in negatives.hilbert_keys(cells, 3)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()
