"""Held-out accuracy of the quality rules and of the network that looks for keys, on rows made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from supportlake.llm import quality, secret_scan


def _text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(rng.randint(20, 60))]
    return " ".join(words if good else [word + "###" for word in words])


def test_quality_rules_tell_unseen_texts_apart(spark):
    rng = random.Random(1)
    rows = [(k, _text(rng, k % 2 == 0), k % 2 == 0) for k in range(400)]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(400, None), (401, ""), (None, "no id")],
                                 "doc_id long, text string")
    # A label that is missing, one that occurs twice and one without a document do no harm.
    labels = spark.createDataFrame([(k, int(good)) for k, _, good in rows] + [(0, 1), (401, None), (999, 1)],
                                   "doc_id long, quality int")
    ensemble = quality.fit_quality(docs, labels, F.col("doc_id") < 300)
    scored = quality.score_quality(docs, ensemble).collect()
    assert len(scored) == 403 and all(0 <= row["score"] <= 1 for row in scored)
    unseen = [row for row in scored if row["doc_id"] is not None and 300 <= row["doc_id"] < 400]
    right = sum((row["score"] >= 0.5) == (row["doc_id"] % 2 == 0) for row in unseen)
    assert len(unseen) == 100 and right >= 98


def test_quality_without_two_classes_is_constant(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = [row["score"] for row in quality.score_quality(docs, quality.fit_quality(docs, labels, F.lit(True))).collect()]
    assert scores == [0.5, 0.5]


def test_network_finds_unseen_keys_and_leaves_plain_tokens():
    # Invented keys after a telling name, and invented file names in plain prose.
    rng = random.Random(2)

    def sample(secret: bool) -> str:
        if secret:
            key = "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=30)) + "7"
            return f"the api_key = {key} was here"
        return f"see the page /{'-'.join(rng.choices(['annual', 'report', 'summary', 'notes'], k=4))}-2024 for more"

    def windows(texts: list[str]) -> list[str]:
        return [secret_scan._windows(text, *secret_scan.candidate_spans(text)[0])[0] for text in texts]

    secret = np.arange(600) % 2 == 0
    network = secret_scan.KeyNetwork.train(windows([sample(bool(s)) for s in secret]), secret)
    likely = network.probability(windows([sample(bool(s)) for s in secret])) >= network.threshold
    assert likely[secret].mean() >= 0.95 and likely[~secret].mean() <= 0.05
    assert secret_scan.KeyNetwork.train(windows([sample(True)]), np.array([True])) is None


def test_network_learns_where_secrets_are_rare(spark):
    # Invented keys, one among a hundred invented file names.
    rng = random.Random(3)

    def key() -> str:
        return "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=30)) + "7"

    def path() -> str:
        return f"see the page /{'-'.join(rng.choices(['annual', 'report', 'summary', 'notes', 'letter'], k=6))}-2024 for more"

    docs = spark.createDataFrame([(f"the api_key = {key()} was here" if k % 100 == 0 else path(),) for k in range(6000)],
                                 "text string")
    network = secret_scan.fit_network(docs, most=400)
    assert network is not None
    assert sum(bool(secret_scan.text_spans(f"here is {key()} for you", network)) for _ in range(20)) >= 18
    assert sum(bool(secret_scan.text_spans(path(), network)) for _ in range(20)) <= 1


def test_keys_that_no_pattern_knows_are_found(spark):
    # Made-up card-like numbers in plain prose. No text holds a known secret.
    rng = random.Random(4)

    def prose(token: str) -> str:
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(8)]
        return " ".join([*words[:4], token, *words[4:]])

    def number() -> str:
        return "".join(rng.choices("0123456789", k=16))

    docs = spark.createDataFrame([(k, prose(number())) for k in range(300)], "doc_id int, text string")
    network = secret_scan.fit_network(docs)
    keys = [prose(key) for key in secret_scan.random_keys(200, seed=8)]
    missed = [text for text in keys if not secret_scan.pattern_spans(text)]
    assert len(missed) > 100
    assert sum(bool(secret_scan.text_spans(text, network)) for text in missed) >= 0.95 * len(missed)
    assert sum(bool(secret_scan.text_spans(prose(number()), network)) for _ in range(200)) <= 4


def test_network_learns_from_every_candidate(spark):
    # Invented file names. The one that comes last by hash is left out once.
    rng = random.Random(5)
    texts = [f"see the page /{'-'.join(rng.choices(['annual', 'report', 'summary', 'notes'], k=5))}-{k} for more"
             for k in range(1000, 1900)]
    windows = [(text, secret_scan._windows(text, *secret_scan.candidate_spans(text)[0])[0]) for text in texts]
    docs = spark.createDataFrame(windows, "text string, window string").orderBy(F.xxhash64("window"))
    last = docs.collect()[-1]["text"]
    whole, less = (secret_scan.fit_network(part, most=400) for part in (docs, docs.where(F.col("text") != last)))
    assert np.abs(whole.filters - less.filters).max() > 1e-6
