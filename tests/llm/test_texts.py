"""Near copies, fingerprints, secrets, likelihoods, toxicity and mixtures of small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from near_texts import components_by_force, near_texts
from pyspark.sql import functions as F

from linkrank.llm import jaccard, likelihood, mixing, phrases, secrets, toxicity
from linkrank.llm.markov import Model, log10_probabilities
from linkrank.llm.shared import part_of
from linkrank.session import job_folder

SCHEMA = "doc_id bigint, text string, source string, n bigint"


def frame(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("few_sets", [2, 32])
def test_similar_documents_equal_brute_force(spark, monkeypatch, few_sets):
    monkeypatch.setattr(jaccard, "FEW_SETS", few_sets)
    texts = near_texts()
    found = sorted(map(tuple, jaccard.similar_documents(frame(spark, texts)).collect()))
    assert found == components_by_force(texts, Fraction(3, 4))


def test_shared_tokens_are_counted_in_little_memory():
    rng = np.random.default_rng(5)
    tokens = [np.sort(rng.integers(0, 1 << 40, 50_000)) for _ in range(40)]
    tokens[1][:] = tokens[0]
    keys = [np.full(50_000, k) for k in range(1, 41)]
    numbers = pa.list_(pa.int64())
    part = pa.table({"kind": [jaccard.OPEN] * 40, "keys": pa.array(keys, numbers), "values": pa.array(tokens, numbers)})
    tracemalloc.start()
    found = jaccard.count_shared(part).to_pydict()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    shared = dict(zip(found["set_key"], found["shared"]))
    assert shared[1] == shared[2] == 50_000
    assert most < part.nbytes


def test_no_documents_have_no_groups(spark):
    assert jaccard.similar_documents(frame(spark, ["a"]).limit(0)).count() == 0


def test_fingerprints_follow_the_next_document(spark):
    texts = ["one two three four five six", None, "é x", "one two three four five six", "z"]
    rows = phrases.compare_edits(frame(spark, texts)).orderBy("doc_id").collect()
    for row, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        changed = phrases.edited(text or "", following or "")
        assert row.n_chars == len(text or "")
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert rows[0].fingerprint == rows[3].fingerprint != rows[2].fingerprint
    assert phrases.fingerprints(frame(spark, texts)).count() == len(texts)


def test_fingerprints_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE_ROWS", 3)
    rows = [(None, "null id")] + [(i // 2 * 7, f"{i:03} word {'more ' * (i % 5)}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    found = sorted((r.n_chars, r.edited_sha256) for r in phrases.compare_edits(docs).collect())
    texts = [t for _, t in rows]
    changed = [phrases.edited(a, b) for a, b in zip(texts, texts[1:] + texts[:1])]
    assert found == sorted((len(t), hashlib.sha256(c.encode()).hexdigest()) for t, c in zip(texts, changed))


def test_thousands_of_ranges_are_found_in_a_small_plan(spark):
    cuts = list(range(10, 50_010, 10))
    ids = spark.range(-5, 50_020).selectExpr("nullif(id, 77) as doc_id").withColumn("part", part_of(cuts))
    assert len(ids._jdf.queryExecution().toString()) < 5_000
    wrong = ids.where("part <> if(doc_id is null or doc_id < 10, 0, least(doc_id div 10, 5000))")
    assert wrong.count() == 0


def test_secrets_are_found_and_redacted(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7" * 8
    texts = [f"é password = 'abc.def' {key}", "token=abc password: token:abcdef API_KEY=123456", "deadbeef" * 3, None, "AKIA1"]
    rows = secrets.find_secrets(frame(spark, texts)).orderBy("doc_id").collect()
    found = [[(s.name, s.start, s.end) for s in row.secrets] for row in rows]
    assert found == [[("assign", 2, 21), ("access", 23, 43)], [("assign", 33, 47)], [("hex", 0, 24)], [], []]
    clean = [r.text for r in secrets.redacted(frame(spark, texts)).orderBy("doc_id").collect()]
    assert clean == ["é [SECRET]' [SECRET]", "token=abc password: token:abcdef [SECRET]", "[SECRET]", None, "AKIA1"]


def test_whole_private_keys_go(spark):
    # Made-up keys: whole, with headers, cut short, and a begin line alone.
    body = "\n".join("QUJD" * 12 for _ in range(20))
    whole = f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,X-Y\n\n{body}\nAB==\n-----END RSA PRIVATE KEY-----"
    texts = [f"a {whole} b", f"a -----BEGIN PRIVATE KEY-----\n{body}\n\nSome more words.", "-----BEGIN PRIVATE KEY----- b",
             "-----BEGIN PRIVATE KEY-----" + " word" * 200_000]
    clean = [r.text for r in secrets.redacted(frame(spark, texts).withColumn("secrets", F.lit("s"))).orderBy("doc_id").collect()]
    assert clean == ["a [SECRET] b", "a [SECRET]\n\nSome more words.", "[SECRET] b", "[SECRET]" + " word" * 200_000]


def test_contract_columns_equal_plain_search(spark):
    # Made-up credentials between random signs.
    rng = random.Random(11)
    signs = ["password", "Token", "api_key", "secret", "=", ": ", '"', "'", " ", "é", "AKIA", "Q7Z9" * 4, "0af3" * 6, "abc", "deadbeef", "\n", "x.y-z"]
    texts = ["".join(rng.choices(signs, k=25)) for _ in range(150)]
    spark.createDataFrame(enumerate(texts), "doc_id bigint, text string").write.parquet(f"{(folder := job_folder(spark, 't-secrets'))}/documents.parquet")
    for row in secrets.document_secrets(spark, folder).collect():
        found = []
        for k, rule in enumerate(secrets.BASE_RULES):
            found += [(m.start(), k, m.end()) for m in re.finditer(rule.pattern, texts[row.doc_id]) if len(m[rule.group]) >= rule.least]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(f[1] == k for f in found) for k in range(3)]
        listed = ",".join(f"{secrets.BASE_RULES[k].name}:{a}:{b}" for a, k, b in sorted(found))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("(token|api_?key)=") == [frozenset({"api", "key"}), frozenset({"tok", "oke", "ken"})]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_forward_recursion_sums_over_all_paths():
    model = Model.random(3, np.array([2.0, 3.0, 4.0]))
    symbols = [1, 2, 1, 0]
    total = 0.0
    for path in np.ndindex(*[3] * len(symbols)):
        p, before = 1.0, 0
        for state, symbol in zip(path, symbols):
            p *= model.moves[before, state] * model.shows[symbol, state]
            before = state
        total += p
    found = log10_probabilities(model, np.array([0, *symbols]), np.array([1, len(symbols)]))
    assert found[1] == pytest.approx(np.log10(total)) and np.isfinite(found).all()


def test_states_predict_held_out_texts_better_than_single_words(spark):
    rng = random.Random(1)
    kinds = ["red green blue pink grey".split(), "one two three four five".split()]
    texts = [" ".join(rng.choice(kinds[i % 2]) for _ in range(60)) for i in range(200)] + [None, "unseen words"]
    docs = frame(spark, texts).selectExpr("*", "doc_id % 5 = 2 as held_out")
    rows = likelihood.likelihoods(docs).collect()
    assert len(rows) == len(texts) and all(np.isfinite(r.score) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)


def test_states_are_learned_from_all_texts_and_not_the_first_long_one(spark):
    rng = random.Random(4)
    kinds = ["red green blue pink grey".split(), "one two three four five".split()]
    texts = [" ".join(rng.choices(["long", "text"], k=310_000))]
    texts += [" ".join(rng.choice(kinds[i % 2]) for _ in range(60)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, i % 5 == 2) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, held_out boolean").coalesce(1)
    held = [r for r in likelihood.likelihoods(docs).collect() if r.held_out]
    # Knowing the kind of a text leaves five words to choose from.
    assert np.mean([r.score / r.n_tokens for r in held]) > -0.8


def test_the_chain_learns_from_earlier_categories(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    texts, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = rng.choices(words, k=40) + (["vile", "nasty"] if bad else [])
        rng.shuffle(text)
        texts.append(" ".join(text))
        labels.append((i, int(i % 3 > 0), int(bad)))
    docs = frame(spark, texts)
    chain = toxicity.train(docs.where("doc_id < 500"), spark.createDataFrame(
        [*labels, (None, 1, 1), (7, None, 1)], "doc_id bigint, quality int, toxic int"))
    rows = toxicity.score(docs.where("doc_id >= 500"), chain).collect()
    assert np.mean([r.rejected == (r.doc_id % 4 == 0) for r in rows]) > 0.97
    assert len(chain.probabilities(pa.array([None, ""], pa.string()))) == 2


def test_inflected_toxic_words_are_known_by_their_beginnings(spark):
    # Made-up words: 2 stems with very many endings among common words, in one text of 12.
    rng = random.Random(3)
    common = ["".join(rng.choices("aeioust", k=rng.randint(2, 9))) for _ in range(300)]
    texts = []
    for i in range(3_000):
        words = rng.choices(common, k=120)
        if i % 12 == 0:
            words[rng.randrange(120)] = rng.choice(["vrek", "gromb"]) + "".join(rng.choices("aeioustlmn", k=5))
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 12 == 0)) for i in range(2_000)], "doc_id bigint, quality int, toxic int")
    rows = toxicity.score(docs.where("doc_id >= 2000"), toxicity.train(docs, labels)).collect()
    found = [r.rejected for r in rows if r.doc_id % 12 == 0]
    assert sum(found) >= 0.95 * len(found)
    assert sum(r.rejected for r in rows) - sum(found) <= 0.01 * len(rows)


def test_the_chain_learns_from_twelve_thousand_documents(spark):
    ids = [r.id for r in spark.range(12_000).selectExpr("id", "xxhash64(id) as h").orderBy("h").collect()]
    late = set(ids[8_000::2])
    docs = spark.createDataFrame([(i, "a vile text" if i in late else "a text") for i in ids], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i in late)) for i in ids], "doc_id bigint, quality int, toxic int")
    vile, plain = toxicity.train(docs, labels).probabilities(pa.array(["a vile text", "a text"]))
    assert vile[1] > 0.5 > plain[1]


def test_blocks_keep_to_their_windows(spark):
    rows = [(i, "x" * 99, ("a", "a", "a", "b", None)[i % 5], 0) for i in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("a", 0.2), ("b", 0.5), (None, 0.3)], "source string, weight double")
    found = mixing.mixed(docs, weights, block_chars=100).select("doc_id", "source", "mix.*").collect()
    assert sorted(r.doc_id for r in found) == list(range(500))
    assert all(r.release <= r.slot < r.deadline for r in found) and len({r.slot for r in found}) == 500
    first = [r.source for r in sorted(found, key=lambda r: r.slot)[:100]]
    assert [first.count(s) for s in ("a", "b", None)] == [20, 50, 30]
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert {r.source for r in mixing.mixed(docs, spark.createDataFrame([("a", 0.0), ("b", 2.0)], "source string, weight double")).collect()} == {"b"}


def test_many_sources_and_small_weights(spark):
    shares = spark.range(2000).selectExpr("concat('=s', id) as source_key", "1 + id % 3 as slots")
    rows = mixing.period(shares).collect()
    assert sorted(r.slot for r in rows) == list(range(rows[0].period_slots))
    for r in rows:
        assert r.job * r.period_slots // r.slots <= r.slot < -(-(r.job + 1) * r.period_slots // r.slots)
    sizes = spark.createDataFrame([("=a", 1), ("=b", 1)], "source_key string, total bigint")
    weights = spark.createDataFrame([("a", 0.9995), ("b", 0.0005)], "source string, weight double")
    assert {r.source_key: r.slots for r in mixing.source_shares(sizes, weights).collect()} == {"=a": 1999, "=b": 1}
