"""Phrase mining, ranked search and language model scores against brute-force versions on small made-up tables."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from retailframes.llm import language_model, lexical_search, phrases

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, n long, word string, score double"


def made_up(seed: int, texts: int) -> list[str | None]:
    """Texts over few words with fixed phrases, and odd rows: null, empty, repeated, one long text, other scripts."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "eps", "Zoë's", "новый", "\x00nul", "12", "x" * 300]
    pieces = ["alpha Beta gamma delta", "new york", "eps\tZoë's новый", "12 12 12"] + words
    out = [rng.choice([" ", "  ", ". ", "\n", ", "]).join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(texts)]
    return out + [None, "", " \n\t", "same text", "same text", "new york " * 2000, "!?,"]


def table(spark, texts, langs=("en", None, "und", "Zz")):
    rows = [(i, t, langs[i % len(langs)], 7, "w", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, "doc_id"), rows


def plain_phrases(rows, threshold, longest, top, absorbed):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= threshold}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * a >= absorbed * n[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, _, left, right = min((2000000 * n[p] // (n[p[:k]] + n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("threshold, longest, top", [(3, 4, 2000), (10, 3, 5), (2, 5, 50)])
def test_phrases_equal_plain_counts(spark, threshold, longest, top):
    df, rows = table(spark, made_up(threshold, 120))
    got = phrases.collocations(df, threshold=threshold, longest=longest, top=top).collect()
    want = plain_phrases(rows, threshold, longest, top, 80)
    assert len(want) > 4 and sorted(map(tuple, got)) == want


def test_only_the_strongest_phrases_are_counted_by_their_words(spark, monkeypatch):
    # Made-up texts in which nearly every pair of words is frequent.
    rng = random.Random(4)
    df, rows = table(spark, [" ".join(rng.choices([f"w{i}" for i in range(20)], k=200)) for _ in range(60)], ["en"])
    kept, stored = {}, phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda df, job: kept.setdefault(job, []).append(stored(df, job)) or kept[job][-1])
    got = phrases.collocations(df, threshold=10, top=5).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 10, 4, 5, 80)
    assert len(plain_phrases(rows, 10, 4, 2000, 80)) > 300
    assert sum(t.count() for t in kept["phrase-counts"]) < 50


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_marks_survive_equal_keys(spark):
    keys = [-1, 0, 1, 63, 64, 1 << 40, -(1 << 63)]
    marks = phrases.Marks.of(spark.createDataFrame([(k,) for k in keys + keys], "key long"))
    assert marks.hold(np.array(keys, dtype=np.int64).view(np.uint64)).all()
    assert not marks.hold(np.array([2, 65, 1000], dtype=np.uint64)).any()


def plain_search(rows, queries, k):
    terms = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    docs = [(i, Counter(terms(text))) for i, text, *_ in rows]
    n_docs, length = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    out = []
    for item, text in queries:
        scores = []
        for i, c in docs:
            m, score = 25 + 75 * sum(c.values()) * n_docs // max(1, length), 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in docs) + 1)))
                score += weight * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_search_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(5)
    letters = ["".join(rng.choices("abcdeé", k=3)) for _ in range(60)]
    texts = [" ".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)]
    df, rows = table(spark, texts + texts[:20] + made_up(1, 5))
    queries = [(i, "-".join(rng.choices(letters, k=rng.randint(1, 12)))) for i in range(12)]
    queries += [(100, ""), (101, "nowhere"), (102, "new york new York"), (103, "x" * 300)]
    asked = spark.createDataFrame(queries + [(104, None)], "item_id long, text string")
    want = plain_search(rows, queries, 10)
    # Small blocks and few first documents, so that bounds decide.
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "PILOT", 50)
    assert sorted(map(tuple, lexical_search.search(df, asked).collect())) == want
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 100)
    assert sorted(map(tuple, lexical_search.search(df, asked).collect())) == want


def test_search_of_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), table(spark, ["a b"])[0]
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, items).collect() == []
    assert lexical_search.search(some, items.where("item_id = 2")).collect() == []


def test_summaries_bound_every_document():
    rng = np.random.default_rng(3)
    sizes = rng.integers(0, 20, 500)
    terms = np.concatenate([np.sort(rng.choice(40, n, replace=False)) for n in sizes])
    index = lexical_search.BlockedIndex(np.arange(500), np.append(0, np.cumsum(sizes)), terms,
                                        rng.integers(1, 1000, len(terms)), 40)
    for term in range(40):
        docs, begins, summaries = index.blocked(term)
        assert sorted(docs) == [d for d in range(500) if term in terms[index.starts[d]:index.starts[d + 1]]]
        for block, summary in enumerate(summaries):
            for d in docs[begins[block]:begins[block + 1]]:
                own = slice(index.starts[d], index.starts[d + 1])
                assert (summary[terms[own]] >= index.impacts[own]).all()


def test_language_model_counts_and_held_out_accuracy(spark, monkeypatch):
    # Made-up texts in which every word calls for the next one, which single counts can't tell.
    rng = random.Random(2)
    cycle = [f"w{i}" for i in range(12)]
    texts = [" ".join(cycle[(start + i) % 12] for i in range(rng.randint(5, 60))) for start in range(400)]
    texts += made_up(7, 20)
    df, rows = table(spark, texts)
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 16)  # the other words meet their counts in a join
    got = {r.doc_id: r for r in language_model.score_texts(df).collect()}
    tokens = {i: re.findall("[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [""] for i, t, *_ in rows}
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in held, len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    unseen = [got[i] for i in held if i < 400]
    assert sum(r.score for r in unseen) > 0.8 * sum(r.base_score for r in unseen)


def test_language_model_is_normalised():
    rng = np.random.default_rng(1)
    model = language_model.LogBilinear(rng.standard_normal((2 * language_model.CLASSES + 2, language_model.DIMENSIONS + 1)))
    every = np.arange(language_model.CLASSES)
    for one, two in [(0, 0), (5, 900)]:
        logs = model.log_probabilities(np.full_like(every, one), np.full_like(every, two), every)
        assert np.exp(logs).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_of_an_empty_table(spark):
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA)).collect() == []
