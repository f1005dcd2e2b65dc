import hashlib
import random

from creatorlens.llm.chat_format import conversation_digests, format_conversations, parse_turns, render_turn

# Made-up turns around the format's own marks.
PARTS = ["\\", "### ", "</turn>", "a", "\n", ": ", "#", " ", "é", "</turn", "### Assistant: "]
ROLES = ["user", "assistant", "", "User", "%a:b", "\n# ", "é", "ß", "\\", "1x", "### "]


def test_any_turn_reads_back():
    random.seed(5)
    for _ in range(3000):
        turns = [(random.choice(ROLES), "".join(random.choices(PARTS, k=random.randint(0, 9)))) for _ in range(3)]
        rendered = "".join(render_turn(*t)[0] for t in turns)
        assert [t[:2] for t in parse_turns(rendered)] == turns


def test_plain_text_is_not_escaped():
    assert render_turn("user", r"a \ b")[0] == "### User: a \\ b</turn>\n"


def test_digests_match_the_source(spark):
    rows = [(1, 1, "assistant", "b ### x"), (1, 0, "user", "a"), (2, 0, "user", None), (2, 1, None, "\\</turn>"), (None, 0, "assistant", "é")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    for conv in (1, 2, None):
        mine = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        learnt = "".join(x for _, r, x in mine if r == "assistant")
        assert found[conv].n_turns == len(mine)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in mine).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert conversation_digests(format_conversations(turns.limit(0))).count() == 0
