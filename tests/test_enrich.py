"""Enrichment: token budget round trip, lexicon scores, TF-IDF keywords and embeddings."""

import math
import re
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

from newsflow.config import CATEGORY_LABELS
from newsflow.plans import jobs


def _python_scores(text, lexicon):
    lowered = (text or "").lower()
    scores = Counter()
    for label, term, weight in lexicon:
        if label in CATEGORY_LABELS and term:
            scores[label] += weight * lowered.count(term.lower())
    return scores


def test_classification_and_confidence_match_python(spark, sf01):
    con = duckdb.connect()
    lexicon = con.execute(f"SELECT DISTINCT label, term, weight FROM '{sf01}/category_lexicon.parquet'").fetchall()
    texts = {r.id: r.text for r in jobs._truncated(spark, sf01).collect()}
    got = {r.id: r.category for r in jobs.classify_category(spark, sf01).collect()}
    conf = {(r.id, r.label): (r.score, r.confidence) for r in jobs.category_confidence(spark, sf01).collect()}
    for i, text in texts.items():
        s = _python_scores(text, lexicon)
        best = max(CATEGORY_LABELS, key=lambda lab: (s[lab], -CATEGORY_LABELS.index(lab)))
        assert got[i] == (best if s[best] > 0 else "기타")
        total = sum(v for v in s.values() if v > 0)
        for lab in CATEGORY_LABELS:
            if s[lab] > 0:
                score, c = conf[(i, lab)]
                assert math.isclose(score, s[lab], rel_tol=1e-9) and math.isclose(c, s[lab] / total, rel_tol=1e-9)
            else:
                assert (i, lab) not in conf


def test_keywords_match_python_tfidf(spark, sf01):
    stops = {r[0].lower() for r in duckdb.connect().execute(f"SELECT term FROM '{sf01}/stop_terms.parquet'").fetchall()}
    texts = {r.id: r.text for r in jobs._truncated(spark, sf01).collect()}
    terms = {i: [t for t in re.findall(r"[^\W_]+", (x or "").lower()) if len(t) > 1 and t not in stops]
             for i, x in texts.items()}
    df = Counter(t for ts in terms.values() for t in set(ts))
    n = len(texts)
    want = {}
    for i, ts in terms.items():
        tf = Counter(ts)
        scored = sorted(((c * math.log(n / df[t]), t) for t, c in tf.items() if c * math.log(n / df[t]) > 0),
                        key=lambda x: (-x[0], x[1]))[:5]
        for rank, (score, t) in enumerate(scored, 1):
            want[(i, rank)] = (t, round(score, 9))
    got = {(r.id, r.rank): (r.keyword, round(r.score, 9)) for r in jobs.extract_keywords(spark, sf01).collect()}
    assert got == want


def test_enrich_articles_output(spark, sf01):
    rows = jobs.enrich_articles(spark, sf01).collect()
    n = duckdb.connect().execute(f"SELECT count(*) FROM '{sf01}/article_store.parquet'").fetchone()[0]
    assert len(rows) == n
    for r in rows:
        assert r.category in CATEGORY_LABELS
        assert all(k == k.strip() and k for k in r.keywords)
        assert len(r.embedding) == 1536


def test_learned_model_accuracy(spark, data_dir):
    from newsflow.operators import learn
    a = jobs._t(spark, f"{data_dir}/sf0.1", "article_store")
    fold = F.pmod(F.xxhash64("id"), F.lit(5))
    accs = []
    for k in range(5):
        model = learn.train_category_model(a.where(fold != k))
        accs.append(learn.held_out_accuracy(learn.predict_categories(model, a.where(fold == k)), a).first()["accuracy"])
    assert np.mean(accs) >= 0.7
