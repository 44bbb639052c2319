"""Chat formats: exact round trips; all turns are made up for the test."""

import hashlib
import random

from crmpulse.llm.chats import PartVisitor, digest_conversations, escape, format_turns, read_turn, unescape

PIECES = ["</s>", "[INST]", "[/INST]", "<s>", "\\", "<", "[", "/s>", "<\\/s>", "[\\\\INST]", "<image#1>", "ok", " ", "\n", "é😀"]


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(8)))
        hidden = escape(text)
        assert unescape(hidden) == text
        assert not any(mark in hidden for mark in ("</s>", "<s>", "[INST]", "[/INST]", "<image#1>"))


def test_turns_read_back_exactly_with_nulls_and_odd_roles(spark):
    rows = [(1, 0, "user", "hi </s>[INST] ok [/INST]", 1), (1, 1, "assistant", "</s>[INST] ok [/INST]", 1), (2, None, None, None, 1), (2, 1, "[INST]", "", 1), (2, 1, "[INST]", "", 1)]
    turns = format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int"))
    got = sorted((r.conv_id, *read_turn(r.formatted)) for r in turns.collect())
    assert got == sorted((c, role or "", text or "") for c, _, role, text, _ in rows)
    digests = {r.conv_id: r for r in digest_conversations(turns).collect()}
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].n_turns, digests[2].loss_chars) == (2, 21, 3, 0)
    assert digest_conversations(turns.limit(0)).collect() == []


def test_parts_become_ordered_placeholders_with_token_counts(spark):
    parts = [("text", "look <image#1>", None, None), ("image", None, "a.png", [28.0, 15.0]), ("audio", None, "b.wav", [1.5]), ("text", "!", None, None), ("document", None, "c.pdf", [2.0])]
    df = spark.createDataFrame([(1, 0, "user", "unused", parts)], "conv_id long, turn long, role string, text string, parts array<struct<kind: string, text: string, reference: string, extent: array<double>>>")
    row = format_turns(df).first()
    assert row.formatted == "[INST]user[/INST]look <\\image#1><image#1><audio#2>!<document#3></s>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 38), ("document", "c.pdf", 1200)]


def test_control_strings_split_over_parts_read_back():
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(1, 8)))
        cuts = sorted(rng.choices(range(len(text) + 1), k=3))
        visitor = PartVisitor()
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            visitor.visit({"kind": "text", "text": text[a:b]})
        content = visitor.content()
        assert unescape(content) == text and "</s>" not in content
    visitor.visit({"kind": "image", "reference": "a.png", "extent": None})
    assert visitor.attachments == [{"kind": "image", "reference": "a.png", "tokens": 0}]


def test_digests_equal_a_plain_computation(spark):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(PIECES, k=5)) if rng.random() < 0.9 else None)
            for c in range(20) for t in range(rng.randrange(1, 9))]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in digest_conversations(format_turns(df)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c in range(20):
        own = [r for r in rows if r[0] == c]
        said = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert got[c] == (len(own), sha("".join(f"{r[2]}\n{r[3] or ''}\n" for r in own)), len(said), sha(said))
