"""Operations on small documents that the tests make up, against plain-Python versions."""

import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from corpus_pipeline import keep_known_languages
from newsflow.llm.components import connected_components
from newsflow.llm.decontaminate import find_leaks
from newsflow.llm.fingerprints import compare_texts, fingerprint_documents
from newsflow.llm.language import UNKNOWN, identify_languages, learn_languages
from newsflow.llm.near import near_duplicates
from newsflow.llm.packing import best_fit, lower_bound, pack_documents
from newsflow.llm.repeats import remove_repeats
from newsflow.llm.sharding import assign_shards
from newsflow.llm.tokens import count_tokens, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, block int, n_words int, shard string"


def made_up_documents(seed: int = 5) -> list[tuple]:
    """Random words with shared passages, near copies, equal texts and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "日本", "X.", "##"]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    passage, base, rows = some(30), some(120), []
    for i in range(60):
        text = some(rng.randrange(1, 90))
        if i % 3 == 0:
            text[len(text) // 2: len(text) // 2] = passage
        if i % 5 == 0:
            text = base.copy()
            text[rng.randrange(120)] = "edited"
        if i % 7 == 0:
            text = base.copy()
        rows.append((i * 3 + 1, rng.choice([" ", "\n", "  "]).join(text)))
    rows += [(500, None), (501, ""), (502, " \n\t "), (503, "one"), (504, "one"), (503, "one"), (None, " ".join(passage)), (505, "x" * 50_000)]
    return [(i, t, None if i and i % 2 else "aa", 1, 2, "s") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("block_bytes", [500, 1 << 23])
def test_repeats_match_brute_force(docs, nothing, block_bytes):
    window, rows = 10, made_up_documents()
    first = {}
    order = lambda i: float("inf") if i is None else i
    for i, text, *_ in rows:
        words = words_of(text)
        for p in range(len(words) - window + 1):
            key = tuple(words[p: p + window])
            first[key] = min(first.get(key, order(i)), order(i))
    expected = []
    for i, text, *_ in rows:
        words = words_of(text)
        gone = [False] * len(words)
        for p in range(len(words) - window + 1):
            if first[tuple(words[p: p + window])] < order(i):
                gone[p: p + window] = [True] * window
        expected.append((i, text is None, len(words), [w for w, g in zip(words, gone) if not g]))
    found = remove_repeats(docs, window, block_bytes=block_bytes).collect()
    assert sorted(((r.doc_id, r.text is None, r.n_words, words_of(r.text)) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.n_removed == sum(x.words for x in r.repeats) for r in found)
    assert remove_repeats(nothing, window).count() == 0


@pytest.mark.parametrize("group_shingles", [300, 1 << 22])
def test_near_duplicates_match_all_pairs(docs, nothing, group_shingles):
    sets = {}
    for i, text, *_ in made_up_documents():
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[p: p + 4]) for p in range(len(words) - 3)} or ({tuple(words)} if words else set())
    ids = [i for i in sets if i is not None]
    least = {i: i for i in ids}
    links = [(a, b) for a, b in combinations(ids, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates(docs, 4, 85, block_bytes=2_000, group_shingles=group_shingles).collect()
    assert len(found) == len(made_up_documents())
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), least.get(r.doc_id)) for r in found)
    assert near_duplicates(nothing, 4, 85).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_fingerprints_are_equal_for_equal_texts_only(docs):
    found = fingerprint_documents(docs).select("text", "fingerprint").collect()
    assert len({r.text or "" for r in found}) == len({r.fingerprint for r in found}) == len({(r.text or "", r.fingerprint) for r in found})


def test_differing_branches_locate_the_edit(spark):
    old = "First line here.\nSecond line of it.\n\nAnother part.\nIts end."
    pairs = spark.createDataFrame([(old, old.replace("Its", "The")), (old, old), (None, ""), ("a", None)], "a string, b string")
    compared = {which: compare_texts(pairs.filter(which), "a", "b").first() for which in ("a <> b", "a = b", "a is null", "b is null")}
    edit, same, empty, gone = compared.values()
    assert [(e.section, e.paragraph) for e in edit.edits] == [(1, 1)] and 0 < edit.likeness < 1
    assert same.likeness == empty.likeness == 1 and same.edits == [] and gone.likeness == 0


def test_leaks_are_found_at_any_place_and_clean_texts_left(spark):
    rng = random.Random(2)
    some = lambda n: " ".join(f"v{rng.randrange(900)}" for _ in range(n))
    items = [(i, some(20 + 5 * i)) for i in range(6)] + [(7, None), (8, "too short"), (9, "北京是哪个国家的首都？")]
    edited = items[5][1].rsplit(" ", 1)[0] + " other"
    rows = [(i, f"{some(i)} {items[i][1].upper()}! {some(9)}") for i in range(6)] + [
        (10, some(300)), (11, None), (12, ""), (13, "too short"), (14, edited), (10, items[0][1]), (None, items[0][1]),
        (15, "short, too"), (16, "请问，北京是哪个国家的首都？谢谢"), (17, "not too short")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(6)} | {(14, 5), (10, 0), (13, 8), (17, 8), (16, 9)}


def test_every_edited_passage_of_the_required_similarity_is_found(spark):
    """Compared with the exact similarity of every item-sized window of every document."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(1, 10)))
    items = [[word() for _ in range(rng.randrange(15, 45))] for _ in range(150)]

    def shingles(words):
        return {" ".join(words[i: i + 5]) for i in range(max(1, len(words) - 4))}

    def likeness(a, b):
        return sum(map(len, a & b)) / sum(map(len, a | b))

    rows, expected = [], set()
    for number, item in enumerate(items):
        for edit in range(12):  # made-up edits: words replaced at an end or inside, left out, or put in
            text, n = item.copy(), 1 + edit // 4
            at = [0, len(item) - n, rng.randrange(len(item) - n), rng.randrange(len(item) - n)][edit % 4]
            text[at: at + (n if edit % 4 < 3 else rng.randrange(2))] = [word() for _ in range(rng.randrange(2) if edit % 4 == 3 else n)]
            text = [word() for _ in range(rng.randrange(9))] + text + [word() for _ in range(rng.randrange(9))]
            rows.append((len(rows), " ".join(text)))
            if max(likeness(shingles(item), shingles(text[i: i + len(item)])) for i in range(len(text))) >= 0.8:
                expected.add((len(rows) - 1, number))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(expected) > 900 and found == expected, f"{len(expected - found)} of {len(expected)} missed, {len(found - expected)} too many"


def test_languages_of_held_out_texts(spark, sf01):
    known = spark.read.parquet(f"{sf01}/documents.parquet")
    model = learn_languages(known.filter("doc_id % 4 <> 2"))
    found = identify_languages(known.filter("doc_id % 4 = 2"), model).filter("lang is not null")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = identify_languages(spark.createDataFrame([(None,), ("",), ("123 ?!",)], "text string"), model).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [(UNKNOWN, 0.0)] * 3
    assert learn_languages(known.limit(0))["languages"] == []


def test_texts_with_letters_stay_where_no_language_is_known(spark):
    rows = [(1, "a clean text", None), (2, "12 + 3", None), (3, None, None), (4, "чистый текст", None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert kept.columns == ["doc_id", "text", "lang"] and {r.doc_id for r in kept.collect()} == {1, 4}


def test_token_counts_and_packed_ids_match_the_tokenizer(spark, docs, nothing):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's <|endoftext|>x ΟΔΟΣ 12３ e\u0301 ﬁ!?", "a\x1cb\u3000c\x85d", "", None] + [r[1] for r in made_up_documents()]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens + 1 for r in count_tokens(rows, path).collect()} == {i: len(x) for i, x in ids.items()}
    pieces = pack_documents(rows, path, capacity=64, partition_pieces=20).collect()
    assert sorted((r.doc_id, r.start, r.length, r.ids_crc32) for r in pieces) == sorted(
        (i, at, len(x[at: at + 64]), zlib.crc32(np.array(x[at: at + 64], "<u4").tobytes())) for i, x in ids.items() for at in range(0, len(x), 64))
    sequences = {}
    for r in sorted(pieces, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert pack_documents(nothing, path).count() == count_tokens(nothing, path).count() == 0


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for high in (5, 30, 64):
        lengths = rng.integers(1, high + 1, 200)
        sequence, offset, room = best_fit(lengths, 64)
        assert lower_bound(lengths, 64) <= len(room) == len(set(sequence.tolist()))
    assert lower_bound(np.array([40, 40, 40]), 64) == 3


def test_shards_are_even_and_keep_equal_texts_together(docs, nothing):
    found = assign_shards(docs.filter("doc_id <> 505 or doc_id is null"), 4).collect()
    by_shard, of_text = {}, {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
        of_text.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    assert all(len(s) == 1 for key, s in of_text.items() if key[0])
    sizes = [sum(r.size for r in rows) for rows in by_shard.values()]
    largest = max(sum(r.size for r in found if (r.text_crc32, r.size) == key) for key in of_text)
    assert max(sizes) - min(sizes) <= largest
    assert assign_shards(nothing, 4).count() == 0


def test_small_language_beside_large_ones(spark):
    """Made-up words: one language has thousands of frequent words, the other few and rare ones."""
    large = [(" ".join(f"b{chr(97 + i % 26)}{chr(97 + j % 26)}{chr(97 + (i * j) % 26)}" for j in range(60)), "large") for i in range(400)]
    small = [("zop zup zyp", "small"), ("zup zep zop", "small")]
    model = learn_languages(spark.createDataFrame(large + small, "text string, lang string"), words=40)
    found = identify_languages(spark.createDataFrame([("zop zep",), ("zupp",), ("baab bcde",)], "text string"), model)
    assert {r.text: r.lang_pred for r in found.collect()} == {"zop zep": "small", "zupp": "small", "baab bcde": "large"}
