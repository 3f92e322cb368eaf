"""Chat formatting: conversations as training sequences in which shared beginnings appear once.

Conversations that begin with the same turns are merged into a prefix tree. A tree is
written depth first, each turn once; for every turn it says at which position it would
stand in its conversation, and which stretches of the sequence before it are its
ancestors, so that attention can be limited to them. ``tokenize_trees`` turns characters
into the tokens to train on.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.llm.packing import WordIds
from newsflow.llm.tokens import once, shared_file
from newsflow.session import ship_package

OPEN, CLOSE = "<turn ", "</turn>"
LEARNED_ROLE = "assistant"
#: Characters of conversations that are merged in one task.
FOREST_CHARS = 4 << 20
_SPAN = "struct<start: long, end: long>"
_TREE = (f"text string, turns array<struct<start: long, end: long, position: long, ancestors: array<{_SPAN}>, "
         f"loss: {_SPAN}, parent: int>>, conversations array<struct<conv_id: long, turn: int>>")
_turn = regex.compile(r"<turn ((?:\\.|[^\\>])*)>((?:\\.|[^\\<]|<(?!/turn>))*+)</turn>\n", regex.DOTALL)
_control = regex.compile(r"\\|<(?=/?turn\b)|>")
_escape = regex.compile(r"\\(.)", regex.DOTALL)


def escaped(text: str) -> str:
    """The text with a backslash before all that could be read as control strings; ``unescaped`` undoes it."""
    return _control.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return _escape.sub(r"\1", text)


def format_conversations(turns: DataFrame, forest_chars: int = FOREST_CHARS) -> DataFrame:
    """One row for each prefix tree of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``text`` holds every distinct turn of the tree once, depth first. ``turns`` has for each
    its characters ``[start, end)``, its ``position`` in the conversation, the ``ancestors``'
    stretches, the part to learn from (``loss``, null for roles other than assistant), and the turn
    before it (``parent``, null for the first).
    ``conversations`` has each conversation's last turn in that list.

    Turns are ordered by number, then role and text; null numbers come first, null roles and
    texts are empty, repeated rows are turns of their own. Conversations with one beginning are
    spread over several trees where they exceed ``forest_chars``; one conversation is never split.
    """
    ship_package(turns.sparkSession)
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = F.char_length("text") + F.char_length("role") + 20
    starts = turns.groupBy("conv_id").agg(F.min(F.struct("turn", "role", "text")).alias("first"), F.sum(size).alias("size")).select(
        "conv_id", "size", F.xxhash64("first.role", "first.text").alias("beginning"))
    shares = starts.groupBy("beginning").agg(F.ceil(F.sum("size") / forest_chars).alias("trees"))
    total = turns.agg(F.sum(size)).first()[0] or 0
    forests = max(1, -(-2 * total // forest_chars))
    tree = F.xxhash64("beginning", F.pmod(F.xxhash64("conv_id"), "trees"))
    dealt = starts.join(shares, "beginning").select(F.col("conv_id").alias("c"), F.pmod(tree, F.lit(forests)).alias("forest"))
    return (turns.join(dealt, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
            .groupBy("forest").applyInArrow(_trees, _TREE))


def read_conversations(trees: DataFrame) -> DataFrame:
    """The conversations in formatted trees: one row each, with what the format preserves.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed of each turn),
    ``loss_chars, loss_sha256`` of the text to learn from, ``formatted_chars``, and
    ``formatted_tokens`` (null where the trees have no tokens).
    """
    ship_package(trees.sparkSession)
    trees = trees.select("text", "turns", "conversations", (F.col("token_turns") if "token_turns" in trees.columns else F.lit(None).cast(
        "array<struct<start: long, end: long, position: long>>")).alias("token_turns"))
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
              "formatted_tokens long")

    def read(batches):
        for batch in batches:
            for tree in batch.to_pylist():
                rows = [_read(tree, c["conv_id"], c["turn"]) for c in tree["conversations"]]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                    ("formatted_tokens", pa.int64())]))

    return trees.mapInArrow(read, schema)


def tokenize_trees(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Adds each tree's tokens, those of shared turns once, and what a model needs to train on them.

    ``input_ids`` are the token ids depth first, ``position_ids`` the place of each in its
    conversation, ``loss_mask`` marks those to learn. ``token_turns`` has the stretch
    ``[start, end)`` of each turn, its ``position`` and its ``ancestors``: a token may attend to these
    and to its own turn up to itself. Marks and text are tokenized apart, so marks are
    the same tokens everywhere and no token is half learned. ``tokenizer`` is a file as :func:`newsflow.llm.tokens.count_tokens` takes it.
    """
    ship_package(trees.sparkSession)
    shared = shared_file(trees, tokenizer)
    added = T._parse_datatype_string(
        f"input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
        f"token_turns array<struct<start: long, end: long, position: long, ancestors: array<{_SPAN}>>>")
    types = pa.schema([("input_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
                       ("token_turns", pa.list_(pa.struct([*list(_TURN)[:4]])))])

    def tokenized(batches):
        ids = once(shared, WordIds)
        for batch in batches:
            rows = [_tokens(text, turns, ids) for text, turns in zip(batch["text"].to_pylist(), batch["turns"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array([r[i] for r in rows], f.type) for i, f in enumerate(types))],
                                             names=[*batch.schema.names, *types.names])

    return trees.mapInArrow(tokenized, T.StructType(trees.schema.fields + added.fields))


def _tokens(text: str, turns: list[dict], ids: WordIds) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[dict]]:
    """The ids, positions and loss marks of a tree's tokens, and its turns counted in tokens."""
    cuts = [at for m in _turn.finditer(text) for at in (m.start(), *m.span(2))] + [len(text)]
    found = [np.frombuffer(part, "<u4") for part in ids.of(pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.string()))]
    place = dict(zip(cuts, np.append(0, np.cumsum([len(f) for f in found])).tolist()))
    learned, position, counted = np.zeros(place[len(text)], bool), np.empty(place[len(text)], np.int32), []
    for t in turns:
        start, end = place[t["start"]], place[t["end"]]
        before = counted[t["parent"]] if t["parent"] is not None else None
        first = before["position"] + before["end"] - before["start"] if before else 0
        position[start:end] = np.arange(first, first + end - start)
        if t["loss"]:
            learned[place[t["loss"]["start"]]: place[t["loss"]["end"]]] = True
        counted.append({"start": start, "end": end, "position": first,
                        "ancestors": [{"start": place[a["start"]], "end": place[a["end"]]} for a in t["ancestors"]]})
    return np.concatenate(found).astype(np.int32), position, learned, counted


class _Node:
    """A turn and the turns that follow it in some conversation."""

    def __init__(self):
        self.next: dict[tuple[str, str], _Node] = {}
        self.last_of: list[int | None] = []


def _trees(part: pa.Table) -> pa.Table:
    """Merges the conversations of one forest and writes each tree depth first."""
    forest, node, before = _Node(), None, object()
    order = [("conv_id", "ascending"), ("turn", "ascending"), ("role", "ascending"), ("text", "ascending")]
    part = part.take(pc.sort_indices(part, order, null_placement="at_start"))
    for conv, role, text in zip(*(part[c].to_pylist() for c in ("conv_id", "role", "text"))):
        if conv != before:
            if node:
                node.last_of.append(before)
            node, before = forest, conv
        node = node.next.setdefault((role, text), _Node())
    node.last_of.append(before)
    names = ["text", "turns", "conversations"]
    rows = [_written(key, first) for key, first in forest.next.items()]
    types = pa.schema([("text", pa.string()), ("turns", pa.list_(_TURN)), ("conversations", pa.list_(
        pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))])
    return pa.table([pa.array([r[i] for r in rows], types.field(i).type) for i in range(3)], names=names)


_SPAN_ARROW = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_TURN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
                   ("ancestors", pa.list_(_SPAN_ARROW)), ("loss", _SPAN_ARROW), ("parent", pa.int32())])


def _written(key: tuple[str, str], first: _Node) -> tuple[str, list[dict], list[dict]]:
    """A tree's text, turns and conversations. Ancestors that stand side by side are one stretch."""
    parts, turns, conversations, at = [], [], [], 0
    stack = [(key, first, 0, (), None)]
    while stack:
        (role, text), node, position, ancestors, parent = stack.pop()
        head, body = f"{OPEN}{escaped(role)}>", escaped(text)
        end = at + len(head) + len(body) + len(CLOSE) + 1
        parts += head, body, CLOSE, "\n"
        loss = {"start": at + len(head), "end": at + len(head) + len(body)} if role == LEARNED_ROLE else None
        turns.append({"start": at, "end": end, "position": position, "loss": loss, "parent": parent,
                      "ancestors": [{"start": s, "end": e} for s, e in ancestors]})
        conversations += [{"conv_id": c, "turn": len(turns) - 1} for c in node.last_of]
        path = (*ancestors[:-1], (ancestors[-1][0], end)) if ancestors and ancestors[-1][1] == at else (*ancestors, (at, end))
        stack += [(k, n, position + end - at, path, len(turns) - 1) for k, n in reversed(node.next.items())]
        at = end
    return "".join(parts), turns, conversations


def _read(tree: dict, conv_id: int | None, last: int) -> dict:
    """One conversation, from its last turn back to its first, and the loss marks on that way."""
    path, turn = [], last
    while turn is not None:
        path.append(tree["turns"][turn])
        turn = path[-1]["parent"]
    path.reverse()
    text = "".join(tree["text"][t["start"]: t["end"]] for t in path)
    turns = [(unescaped(role), unescaped(body)) for role, body in _turn.findall(text)]
    loss = "".join(unescaped(tree["text"][t["loss"]["start"]: t["loss"]["end"]]) for t in path if t["loss"])
    whole = "".join(f"{role}\n{body}\n" for role, body in turns)
    tokens = tree["token_turns"] and tree["token_turns"][last]
    return {"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
            "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text),
            "formatted_tokens": tokens and tokens["position"] + tokens["end"] - tokens["start"]}
