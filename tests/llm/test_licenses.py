import random
import re

import pytest

from newsflow.llm.licenses import NOTICES, PHRASES, scan_licenses

DOCS = "doc_id long, text string"


def words_of(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def places(text):
    """Plain search of every phrase at every word: number of words, places, first, last and labels."""
    words = words_of(text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_phrases_equal_a_plain_search(spark):
    """Made-up texts of the phrases' own words, so that phrases overlap, repeat and break off."""
    pick = random.Random(4)
    parts = ["Under", "the", "MIT", "license", "Apache", "License,", "Version", "2.0", "CC", "BY-NC", "by", "\n", "é", "CCK"]
    texts = [" ".join(pick.choices(parts, k=pick.randrange(0, 80))) for _ in range(300)]
    texts += [None, "", "...", "cc by nc " * 50, "under the mit license" + " word" * 30_000 + " cc-by-nc", "CC BY NK", "under the MİT license"]
    found = {r[0]: tuple(r)[1:6] for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert found == {i: places(t) for i, t in enumerate(texts)}


def test_edited_notices(spark):
    notice = next(n for n in NOTICES if n.startswith("redistribution")).split()
    changed = [*notice[:9], "also", "elsewhere", *notice[9:15], *notice[16:]]
    half = notice[: len(notice) // 2]
    rows = [(1, " ".join(notice)), (2, "Before. " + " ".join(changed) + " after"), (3, " ".join(half)),
            (4, " ".join(reversed(notice))), (5, "GNU General Public License, version 3; under the MIT license")]
    found = {r.doc_id: (r.labels, r.base_labels, round(r.score, 3)) for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1] == ("bsd", "", 1.0)
    assert found[2][0] == "bsd" and 0.85 <= found[2][2] < 1
    assert found[3] == found[4] == ("", "", 0.0)
    assert found[5] == ("gpl-3,mit", "mit", 1.0)


def test_odd_tables(spark):
    rows = [(1, "cc by nc", "a"), (1, "cc by nc", "a"), (None, "cc by nc", "b"), (2, None, None)]
    found = scan_licenses(spark.createDataFrame(rows, f"{DOCS}, label string"))
    assert sorted((r.doc_id or 0, r.n_base, r.score) for r in found.collect()) == [(0, 1, 1.0), (1, 1, 1.0), (1, 1, 1.0), (2, 0, 0.0)]
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(spark.createDataFrame(rows, f"{DOCS}, label string"), phrases={"mit license": "mit"})
