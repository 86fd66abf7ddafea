"""Chat formatting at token level.

Roles and texts are encoded one by one as ordinary text, and reserved
identifiers above the vocabulary are spliced in between, so nothing that a text
says can become a control token.  Which tokens count for the loss follows from
running sums over the segment lengths.

In the readable form of the output, control strings that occur inside a text
get a backslash after their first character (and one more if they have some
already); reading it back takes one away.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, functions as F

#: Control strings; each has a reserved identifier above the vocabulary.
CONTROLS = ["<s>", "</s>", "[INST]", "[ROLE]", "[/INST]"]
ANSWER, END_ANSWER, TURN, ROLE, END_TURN = range(len(CONTROLS))
_INSIDE = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]|ROLE\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]|ROLE\]))")
#: Words, numbers, signs and white space, each encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """A byte-level vocabulary as ranks, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(2)
def vocabulary(ranks: bytes) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def escape(text: str) -> str:
    """``text`` without control strings; see :func:`unescape`."""
    return _INSIDE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def assemble(roles: list[str], texts: list[str], words: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, str]:
    """Token identifiers, loss mask and readable form of one conversation.

    An answer is ``<s>text</s>``; any other turn ``[INST]role[ROLE]text[/INST]``.
    Only the texts of answers are under the mask.
    """
    first = words.max_token_value + 1
    segments, learnt, shown = [], [], []
    for role, text in zip(roles, texts):
        if role == "assistant":
            plan = [ANSWER, text, END_ANSWER]
        else:
            plan = [TURN, role, ROLE, text, END_TURN]
        for part in plan:
            control = isinstance(part, int)
            shown.append(CONTROLS[part] if control else escape(part))
            segments.append([first + part] if control else words.encode_ordinary(shown[-1]))
            learnt.append(not control and len(plan) == 3)
    # +1 where a learnt segment starts and -1 where it ends; the running sum is the mask.
    ends = np.cumsum([0] + [len(s) for s in segments])
    steps = np.zeros(ends[-1] + 1, np.int32)
    np.add.at(steps, ends[:-1], np.array(learnt, np.int32))
    np.add.at(steps, ends[1:], -np.array(learnt, np.int32))
    ids = np.fromiter((i for s in segments for i in s), np.int32, ends[-1])
    return ids, np.cumsum(steps[:-1]).astype(np.int8), "".join(shown)


def read_back(ids: np.ndarray, mask: np.ndarray, words: tiktoken.Encoding) -> tuple[list[tuple[str, str]], list[str]]:
    """Turns as (role, text), and the texts under the loss mask, from the tokens alone."""
    first = words.max_token_value + 1
    text = lambda low, high: unescape(words.decode(ids[low:high].tolist()))
    turns, marks = [], np.flatnonzero(ids >= first)
    at = 0
    while at < len(marks):
        if ids[marks[at]] - first == ANSWER:
            turns.append(("assistant", text(marks[at] + 1, marks[at + 1])))
            at += 2
        else:
            turns.append((text(marks[at] + 1, marks[at + 1]), text(marks[at + 1] + 1, marks[at + 2])))
            at += 3
    edges = np.flatnonzero(np.diff(np.r_[0, mask, 0]))
    return turns, [text(low, high) for low, high in zip(edges[::2], edges[1::2])]


def format_conversations(turns: DataFrame, ranks: bytes, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id``, ``token_ids``, ``loss_mask`` and ``formatted``.

    Rows are ordered by turn, null first, then by role and text, so repeated
    turns are kept and have one order.  A null role or text is an empty one, and
    rows without a conversation form one together.
    """
    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(ranks)
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start:start + 256]
                made = [assemble(list(r), list(t), words) for r, t in zip(rows["roles"], rows["texts"])]
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "token_ids": [m[0] for m in made],
                                    "loss_mask": [m[1] for m in made], "formatted": [m[2] for m in made]})

    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    # Python gets ids as text: a null among whole numbers would turn them into floats.
    rows = (turns.select(F.col(id_col).cast("string").alias("id"), F.col(turn_col).alias("turn"), empty(role_col).alias("role"),
                         empty(text_col).alias("text"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
            .select("id", F.col("t.role").alias("roles"), F.col("t.text").alias("texts")))
    kind = turns.schema[id_col].dataType.simpleString()
    made = rows.mapInPandas(formatted, "id string, token_ids array<int>, loss_mask array<tinyint>, formatted string")
    return made.withColumn("id", F.col("id").cast(kind))
