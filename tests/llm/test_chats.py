"""Chat records of every layout, formatted and read back. All texts are made up for the tests."""

import json
from hashlib import sha256

from linemill.llm import chats

HARD = [
    "", "plain", r"\### Assistant: </turn> ok", "</turn>\n", "<turn user>\nhi\n</turn>\n", r"\\\</turn>", "a\\", "\\" * 2000 + "<turn ",
    "line\r\nbreaks  and 😀 é", "$1 \\1", "x" * 300_000,
]


def records(spark, rows):
    return spark.createDataFrame([(i, x if x is None or isinstance(x, str) else json.dumps(x, ensure_ascii=False)) for i, x in rows], "conv_id long, record string")


def turns_of(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.conv_id, r.position or 0)):
        out.setdefault(r.conv_id, []).append((r.role, r.text))
    return out


def test_field_paths_of_nested_types():
    schema = "OBJECT<a: BIGINT, m: ARRAY<OBJECT<role: STRING, `x y`: ARRAY<ARRAY<OBJECT<k: DECIMAL(2,1)>>>>>, z: OBJECT<q: VOID>>"
    assert chats.field_paths(schema) == {"a", "m", "m[].role", "m[].x y", "m[].x y[][].k", "z", "z.q"}
    assert chats.field_paths("STRING") == set()


def test_every_layout_gives_the_same_turns(spark):
    pair = [("user", "ask"), ("assistant", "tell")]
    rows = [
        (1, {"id": 7, "messages": [{"role": r, "content": t} for r, t in pair]}),
        (2, {"conversations": [{"from": "human", "value": "ask"}, {"from": "gpt", "value": "tell", "score": 1.5}]}),
        (3, {"turn": 1, "role": "assistant", "text": "tell"}),
        (3, {"turn": 0, "role": "user", "text": "ask"}),
        (4, {"instruction": "ask", "output": "tell"}),
        (5, {"prompt": "ask", "response": "tell", "extra": {"messages": []}}),
    ]
    got = turns_of(chats.canonical_turns(records(spark, rows)))
    assert got == {k: pair for k in range(1, 6)}
    got = turns_of(chats.canonical_turns(records(spark, [
        (1, {"system": "be kind", "instruction": "add", "input": "1 2", "output": None}),
        (2, {"messages": [{"role": None, "content": None}, {"role": "critic", "content": "no"}]}),
    ])))
    assert got == {1: [("system", "be kind"), ("user", "add\n\n1 2"), ("assistant", "")], 2: [("", ""), ("critic", "no")]}


def test_records_of_no_layout_stay_visible(spark):
    rows = [(1, None), (2, "{broken"), (3, {"messages": []}), (4, {"question": "?"}), (5, "")]
    df = chats.canonical_turns(records(spark, rows))
    assert turns_of(df) == {k: [(None, None)] for k in range(1, 6)}
    assert chats.format_turns(df).count() == 0


def test_texts_with_marks_read_back_exactly(spark):
    roles = ["user", "assistant", "</turn>", "a:b>\n", ""]
    said = [[(roles[(i + k) % 5], text) for k in range(3)] for i, text in enumerate(HARD)]
    rows = [(i, {"messages": [{"role": r, "content": t} for r, t in own]}) for i, own in enumerate(said)]
    formatted = chats.format_turns(chats.canonical_turns(records(spark, rows))).cache()
    assert turns_of(chats.read_turns(formatted)) == dict(enumerate(said))
    for r in formatted.collect():
        # only the two real marks stand without a backslash before them
        bare = r.formatted.replace(r"\<turn ", "").replace(r"\</turn>", "")
        assert bare.count("<turn ") == 1 and bare.count("</turn>") == 1

    digests = {r.conv_id: r for r in chats.formatted_conversations(records(spark, rows)).collect()}
    for i, own in enumerate(said):
        learnt = "".join(t for r, t in own if r == "assistant")
        assert digests[i].n_turns == 3 and digests[i].loss_chars == len(learnt)
        assert digests[i].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert digests[i].loss_sha256 == sha256(learnt.encode()).hexdigest()


def test_long_conversation_of_single_turns_keeps_its_order(spark):
    rows = [(i % 2 or None, {"turn": i, "role": "user", "text": str(i)}) for i in range(3000, 0, -1)]
    got = {r.conv_id: r for r in chats.formatted_conversations(records(spark, rows)).collect()}
    assert {k: r.n_turns for k, r in got.items()} == {None: 1500, 1: 1500}
    assert got[1].turns_sha256 == sha256("".join(f"user\n{i}\n" for i in range(1, 3000, 2)).encode()).hexdigest()
    assert chats.formatted_conversations(records(spark, [])).count() == 0
