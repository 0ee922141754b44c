from hashlib import sha256

from sondeqc.llm.chat import Template, digests, segments, unescape

#: Turns made up for the test, with the template's control strings inside texts and roles.
ROWS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "\\### Assistant: </turn> ok"), (1, 2, "assistant", "\\### Assistant: </turn>\n ok\\"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (2, 5, "assistant", "first"), (2, 7, None, "no role"), (2, 7, "a: </turn>\n### b", "x"),
    (3, None, "user", "### " * 3), (3, 0, "user", "#### : : </turn></turn>"), (3, 0, "user", "#### : : </turn></turn>"), (None, 0, "user", "lost"),
    (4, 0, "user", "é" * 50000), (4, 1, "assistant", "\\" * 999),
]


def test_conversations_are_read_back_as_they_were(spark):
    frame = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as segment", "2 as loss")
    found = {r.conv_id: r for r in digests(segments(frame)).collect()}
    assert found.keys() == {1, 2, 3, 4}
    for conv, row in found.items():
        turns = sorted(((-1 if t is None else t), r or "", x or "") for c, t, r, x in ROWS if c == conv)
        learned = "".join(x for _, r, x in turns if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(learned.encode()).hexdigest()
    assert {c: r.in_order for c, r in found.items()} == {1: True, 2: False, 3: False, 4: True}


def test_no_control_string_survives_in_a_text():
    t = Template()
    for text in [r[3] or "" for r in ROWS] + ["\\\\", "\\", "##### x", "</turn></turn>", ":: : "]:
        escaped = t.escape(text)
        assert unescape(escaped) == text
        assert not any(mark in escaped for mark in (t.header, t.colon, t.end.strip()))


def test_empty_table(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert digests(segments(frame)).count() == 0
