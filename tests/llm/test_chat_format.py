import random
from collections import defaultdict

import numpy as np
import pytest

from farewatch.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def made_up():
    """Made-up turns that imitate, escape and split control strings."""
    draw = random.Random(8)
    parts = chat_format.CONTROLS + ["\\", "[", "<", "/", "INST]", "s>", "[\\INST]", "<\\\\/s>", " ok ", "é", "\n", "梦"]
    text = lambda: draw.choice([None, "", "plain words", "".join(draw.choices(parts, k=draw.randint(1, 12)))])
    roles = ["user", "assistant", "assistant", "system", None, "[ROLE]x", "a\nb"]
    return [(draw.choice([1, 2, 3, 4, 5, None]), draw.choice([0, 1, 2, 3, None]), draw.choice(roles), text(), "x")
            for _ in range(120)]


def test_round_trip(spark):
    rows, words = made_up(), chat_format.vocabulary(chat_format.read_ranks())
    expected = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        expected[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    found = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA), chat_format.read_ranks()).collect()
    assert len(found) == len(expected)
    for row in found:
        turns = [t[1:] for t in sorted(expected[row["id"]])]
        ids, mask = np.array(row["token_ids"]), np.array(row["loss_mask"])
        said, learnt = chat_format.read_back(ids, mask, words)
        assert said == turns
        assert learnt == [text for role, text in turns if role == "assistant" and text]
        # The readable form holds exactly the control strings that the tokens do.
        controls = (ids > words.max_token_value).sum()
        assert sum(row["formatted"].count(c) for c in chat_format.CONTROLS) == controls


@pytest.mark.parametrize("text", ["[INST]", "[\\INST]", "[\\\\/INST]", "</s>", "<\\s>", "<<s>>", "[[ROLE]]", "\\[INST]"])
def test_escapes_are_reversible(text):
    safe = chat_format.escape(text)
    assert chat_format.unescape(safe) == text
    assert not any(c in safe for c in chat_format.CONTROLS)


def test_empty_table(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], SCHEMA), chat_format.read_ranks()).count() == 0
