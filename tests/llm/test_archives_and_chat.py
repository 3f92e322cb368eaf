"""Round trips of web archives and formatted conversations."""

import hashlib
import time

import pyarrow as pa
from tokenizers import Tokenizer

from newsflow.llm.chat import _read, _trees, escaped, format_conversations, read_conversations, tokenize_trees, unescaped
from newsflow.llm.tokens import tokenizer_file
from newsflow.llm.warc import read_archives, write_archives


def test_pages_come_back_from_archives(spark):
    pages = [(1, "http://a.example/x y", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (5, "u", None), (4, "u", ""),
             (-3, "u", "z" * 3_000_000), (None, "u", "only"), (9, "v", "twice"), (9, "v", "twice")]
    manifest = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), archive_bytes=100)
    found = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload).decode())
             for r in read_archives(manifest).collect()}
    assert found == {(1, "revisit", 2, 13, None), (2, "response", None, 13, pages[0][2]), (5, "response", None, 0, ""),
                     (4, "revisit", 5, 0, None), (-3, "response", None, 3_000_000, pages[4][2]), (None, "response", None, 4, "only"),
                     (9, "response", None, 5, "twice")}
    assert manifest.groupBy().sum("records").first()[0] == len(pages)
    empty = write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert read_archives(empty).count() == 0


def test_escaping_is_reversible():
    for text in ("</turn> <turn user> \\</turn>\\", "a > b < c \\n", "", "\\\\"):
        assert unescaped(escaped(text)) == text


def test_conversations_come_back_and_shared_turns_are_stored_once(spark):
    # Chat turns made up for this test, with the template's own control strings inside.
    talks = {1: [("user", "Hi"), ("assistant", "Hello</turn>\n<turn user>")], 2: [("user", "Hi"), ("assistant", "Yes?"), ("user", "Bye")],
             3: [("user", "Hi"), ("assistant", "Yes?"), ("assistant", "\\")], 4: [("us>er\n", ""), ("assistant", "")], 5: [("user", "Hi")]}
    rows = [(c, n, r, t or None) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    trees = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in read_conversations(trees).collect()}
    assert set(found) == set(talks)
    for conv, turns in talks.items():
        whole = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(turns), hashlib.sha256(whole.encode()).hexdigest())
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    greeting = next(t for t in trees.collect() if ">Hi<" in t.text)
    assert greeting.text.count(">Hi<") == 1 and greeting.text.count("Yes?") == 1
    assert all(t.position == sum(a.end - a.start for a in t.ancestors) for t in greeting.turns)
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_tokens_of_shared_turns_appear_once_with_their_places(spark):
    # Chat turns made up for this test.
    talks = {1: [("user", "Hi there"), ("assistant", "Hello, you!")], 2: [("user", "Hi there"), ("assistant", "Yes?"), ("user", "Bye")],
             3: [("user", "")]}
    rows = [(c, n, r, t) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    trees = tokenize_trees(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")),
                           tokenizer_file("word_bpe_49k.json")).collect()
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))

    def ids(text):
        return library.encode(text, add_special_tokens=False).ids

    found = set()
    for tree in trees:
        assert len(tree.input_ids) == len(tree.position_ids) == len(tree.loss_mask) == tree.token_turns[-1].end
        for conv in tree.conversations:
            last = tree.token_turns[conv.turn]
            seen = [i for s in (*last.ancestors, last) for i in range(s.start, s.end)]
            assert [tree.position_ids[i] for i in seen] == list(range(len(seen)))
            parts = [(f"<turn {r}>", t, "</turn>\n") for r, t in talks[conv.conv_id]]
            assert [tree.input_ids[i] for i in seen] == [i for p in parts for piece in p for i in ids(piece)]
            assert [tree.input_ids[i] for i in seen if tree.loss_mask[i]] == [
                i for r, t in talks[conv.conv_id] if r == "assistant" for i in ids(t)]
            found.add(conv.conv_id)
    assert found == set(talks) and sum(len(t.token_turns) for t in trees) == 5


def test_reading_a_wide_tree_takes_linear_time():
    def seconds(n):
        table = pa.table({"conv_id": [i // 2 for i in range(2 * n)], "turn": [0, 1] * n, "role": ["user", "assistant"] * n,
                          "text": [f"answer {i}" if i % 2 else "Hi" for i in range(2 * n)]})
        tree = {**_trees(table).to_pylist()[0], "token_turns": None}
        start = time.process_time()
        assert {_read(tree, c["conv_id"], c["turn"])["n_turns"] for c in tree["conversations"]} == {2}
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * seconds(4000)
