"""Language-model scores, whitened embeddings and resampled documents against plain Python and numpy."""

import math
import pickle
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tagweave.llm import resampling, scoring, whitening

DOCS = "doc_id long, text string, text_crc32 int, _row int, score string"


@pytest.fixture(scope="module")
def texts():
    """Made-up sentences of two languages with words of their own, copies, and odd texts."""
    random = np.random.default_rng(5)
    languages = [[f"{a}{b}" for a in part for b in "abcdefghijklmnop"] for part in (("ka", "lo", "mi"), ("tü", "vé", "zo"))]
    made = [" ".join(random.choice(languages[i % 2], 80)) for i in range(700)]
    return [*made, made[0], made[0], None, "", " \n\t", "Rare\x0bWORDS Été  only here", "kaa " * 30_000, "漢字 kab\x00kac"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, 1, 2, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, None)], DOCS).repartition(3)


def plain_words(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [*re.findall("[^\x20\x09-\x0d]+", lower), ""]


def test_scores_by_count_match_plain_python(docs, texts, monkeypatch):
    # With so few counts in the tasks, Spark looks up most words.
    monkeypatch.setattr(scoring, "WITH_COUNTS", 40)
    monkeypatch.setattr(scoring, "WITH_VECTORS", 25)
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i in [*range(len(texts)), None]]
    all_texts = [*texts, texts[0]]
    counts = Counter(word for text, out in zip(all_texts, held, strict=True) if not out for word in plain_words(text))
    tokens, types = sum(counts.values()), len(counts)
    rows = scoring.score_documents(docs).collect()
    assert len(rows) == len(all_texts)
    for r in rows:
        words = plain_words(texts[r.doc_id or 0])
        base = sum(math.log10((counts[w] + 1) / (tokens + types + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), tokens)
        assert r.held_out == held[-1 if r.doc_id is None else r.doc_id] and math.isclose(r.base_score, base, rel_tol=1e-9)


def test_model_finds_unseen_texts_likelier_than_counts_do(docs):
    unseen = [r for r in scoring.score_documents(docs).collect() if r.held_out and r.doc_id < 700]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert len(unseen) > 50 and gain > 0.1   # two languages at most halve what has to be told: 0.3


def test_every_place_is_learned_from(spark):
    # Made-up words, each in one place only.
    text = " ".join(f"w{i}" for i in range(200))
    model, _ = scoring.train_language_model(spark.createDataFrame([(text,)], "text string"))
    of_words = model.outputs[model.classes + 1:]
    assert len(of_words) == 201 and np.abs(of_words).max(axis=1).all()


def test_sent_models_learn_in_numpys_own_type():
    # Adding to arrays of another type object is many times slower.
    model = scoring.LanguageModel([b"a", b"b", b"c"], np.array([3, 2, 1]), 6, 3)
    learner = scoring.Learner(pickle.loads(pickle.dumps(model)))
    assert all(vectors.dtype is np.dtype(np.float32) for vectors in (learner.inputs, learner.outputs, *learner.steps))


def test_draws_find_the_same_parts_as_a_search():
    random = np.random.default_rng(3)
    ends = np.cumsum(1 / np.arange(1, 2000))
    places = random.random((4, 5000)) * ends[-1]
    assert (scoring.Draws(ends)(places) == np.searchsorted(ends, places, side="right")).all()


def test_probabilities_add_up_to_one(docs):
    model, _ = scoring.train_language_model(docs)
    assert np.abs(model.outputs).max() > 0.1
    # Every word after the same two, and one place for all those without vectors.
    inputs = np.full((model.heads + 1, scoring.CONTEXT + 1), model.heads + 1)
    inputs[:, 2:-1], inputs[:, -1] = (3, 7), np.arange(model.heads + 1)
    found = model.log_probabilities(inputs.ravel(), np.arange(len(inputs)) * inputs.shape[1] + scoring.CONTEXT)
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-4)


def test_scores_without_rows(docs):
    assert scoring.score_documents(docs.limit(0)).collect() == []
    model, counts = scoring.train_language_model(docs.limit(0))
    alone = scoring.score_texts(docs.where("doc_id = 3").select("doc_id", "text"), model, counts).first()
    assert (alone._known, alone._base, alone._score) == (0, 0.0, 0.0)


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors along uneven directions, with copies and vectors that can't be used."""
    random = np.random.default_rng(2)
    good = (random.normal(size=(500, 6)) * [3, 2, 1.5, 1, 0.4, 0.1]) @ np.linalg.qr(random.normal(size=(6, 6)))[0] - 5
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [math.inf] * 6, [], [1.0, 2.0]]
    rows = [*good.tolist(), *good[:200].tolist(), *odd]
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, component string")


def test_whitened_vectors_match_numpy(vectors):
    usable = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id < 700}
    steps = {i: np.floor(256 * np.array(v)).astype(int) for i, v in usable.items()}
    distinct = np.unique(np.array(list(steps.values())), axis=0)
    n, sums, values = len(distinct), distinct.sum(axis=0), np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    rows = whitening.whiten_vectors(vectors.repartition(5)).collect()
    assert Counter((r.vec_id, r.component) for r in rows) == Counter((i, c) for i in usable for c in (1, 2, 3, 4))
    white = np.zeros((700, 4))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[r.vec_id], sums, strict=True))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    assert np.allclose(np.cov(white[:500].T, bias=True), np.eye(4), atol=1e-9) and np.array_equal(white[:200], white[500:])


def test_scatter_is_exact():
    rows = np.random.default_rng(1).integers(-2**45, 2**45, (130, 3))
    exact = [[sum(int(a) * int(b) for a, b in zip(rows[:, i], rows[:, j], strict=True)) for j in range(3)] for i in range(3)]
    assert whitening.scatter(rows).tolist() == exact
    assert whitening.scatter(np.full((5, 2), -3)).tolist() == [[45, 45], [45, 45]]


def test_whitening_without_variance_or_rows(vectors):
    assert whitening.whiten_vectors(vectors.limit(0)).collect() == []
    assert whitening.whiten_vectors(vectors.where("vec_id IN (0, 500)")).collect() == []


@pytest.mark.parametrize("longest", [1, 3])
def test_resampled_documents_match_plain_python(spark, docs, texts, longest):
    target = [texts[1], texts[3], None, "漢字"]

    def runs(text: str | None) -> list[int]:
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1)
                for i in range(len(found) - n + 1)]

    def n_words(text: str | None) -> int:
        return len(re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text or ""))

    all_docs = [*enumerate(texts), (None, texts[0])]
    corpus, wanted = (Counter(run for text in part for run in runs(text)) for part in ([t for _, t in all_docs], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {run: math.floor(1000 * math.log((wanted[run] + 1) * (s + 10_000) / ((n + 1) * (t + 10_000)))) for run, n in corpus.items()}
    expected, drawable = {}, []
    for doc_id, text in all_docs:
        found = runs(text)
        weight = sum(gain[run] for run in found) // len(found) if found else 0
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[doc_id] = [len(found), weight, score, None]
        if n_words(text) >= 20:
            drawable.append((-score, -1 if doc_id is None else doc_id, doc_id))
    for rank, (*_, doc_id) in enumerate(sorted(drawable)[:len(drawable) * 10 // 100], 1):
        expected[doc_id][3] = rank
    got = resampling.rank_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert {r.doc_id: list(r[1:]) for r in got.collect()} == expected


def test_resampling_without_rows(spark, docs):
    assert resampling.rank_documents(docs.limit(0), docs).collect() == []
    assert resampling.rank_documents(docs, docs.limit(0)).count() == docs.count()
