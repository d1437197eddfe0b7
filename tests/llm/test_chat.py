"""Formatted conversations read back as they were. All turns are made up for the test."""

from __future__ import annotations

import hashlib

from babelstream.llm.chat import Template, digest, format_chats, read_back, segments_of

NASTY = ["", "\\", "\\\\", "### user: hi </turn>\n", " </turn>", "\\</turn>\n", "a: b\n### ", "<", "/turn>\n", "##", "é\n\U0001f600", "x" * 100_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_survives():
    for template in (Template(), Template(open="<|", middle="|>", close="<|end|>")):
        turns = [(r, a + b) for a in NASTY for b in NASTY for r in ("user", "assistant", "a: ###\\")]
        n, turns_sha, chars, loss_sha, total = digest(((s, loss) for _, s, loss, _ in segments_of(turns, template)), template)
        learnt = "".join(t for r, t in turns if r == "assistant")
        assert (n, turns_sha) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (chars, loss_sha) == (len(learnt), sha(learnt))
        assert total == sum(len(s) for _, s, _, _ in segments_of(turns, template))


def test_conversations(spark):
    rows = [
        (1, 1, "assistant", "two", 0),
        (1, 0, "user", "one", 0),
        (2, 0, "assistant", "out of turn", 0),
        (3, 0, None, None, 0),
        (3, None, "user", "first", 0),
        (None, 0, "user", "no id", 0),
        (4, 0, "user", "twice", 0),
        (4, 0, "user", "twice", 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int")
    segments = format_chats(df)
    got = {r.conv_id: r for r in read_back(segments).collect()}
    assert {k: (r.n_turns, r.valid) for k, r in got.items()} == {1: (2, True), 2: (1, False), 3: (2, False), None: (1, True), 4: (2, False)}
    assert got[1].turns_sha256 == sha("user\none\nassistant\ntwo\n")
    assert got[1].loss_sha256 == sha("two")
    assert got[3].turns_sha256 == sha("user\nfirst\n\n\n")
    text = "".join(r.segment for r in segments.where("conv_id = 1").collect())
    assert text == "### user: one </turn>\n### assistant: two </turn>\n"
    assert read_back(format_chats(df.limit(0))).count() == 0
