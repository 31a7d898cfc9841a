import hashlib
import random

from tessera.llm.chat import Template, conversation_digests, reply_examples

SCHEMA = "conv_id long, turn int, role string, text string, example string, id string"


def made_up_turns():
    """Made-up chat turns, full of control strings and pieces of them."""
    draw = random.Random(4)
    parts = ["<", "|", "im_start", "|>", "<|im_end|>", "<|im_sep|>", "\\", "[INST]", "[\\/INST]", "</s>", "</", "s>", "\n", "é😀", " ok ", "assistant"]
    text = lambda: "".join(draw.choices(parts, k=draw.randint(0, 12)))
    rows = [(c, t, draw.choice(["user", "assistant", "system"]), text()) for c in range(150) for t in range(draw.randint(1, 9))]
    odd = [(900, 0, "user", None), (901, 0, "assistant", None), (902, None, None, "a"), (902, 1, "assistant", "b"), (902, 1, "assistant", "b"),
           (903, 2, "assistant", "later"), (903, 2, "assistant", "equal turn"), (None, 1, "a\n<|im_sep|>b", "c"), (None, 0, "assistant", "d")]
    return rows + odd + [(904, t, ("user", "assistant")[t % 2], "long " * 20) for t in range(300)]


def test_conversations_come_back_from_their_examples(spark):
    rows = made_up_turns()
    draw = random.Random(1)
    table = spark.createDataFrame([(*r, "extra", "extra") for r in draw.sample(rows, len(rows))], SCHEMA)
    talks = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or "")):
        talks.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    hexed = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for key, turns in talks.items():
        replies = "".join(t for r, t in turns if r == "assistant")
        want[key] = (len(turns), hexed("".join(f"{r}\n{t}\n" for r, t in turns)), len(replies), hexed(replies))
    examples = reply_examples(table)
    assert {r[0]: tuple(r[1:5]) for r in conversation_digests(examples).collect()} == want
    for key, number, text, start, end, _ in examples.collect():
        replies = [i for i, (r, _) in enumerate(talks[key]) if r == "assistant"]
        if start is None:  # the turns after the last reply
            assert number == len(replies) + 1 and text.count("<|im_end|>") == len(talks[key])
            continue
        assert text.count("<|im_end|>") == replies[number - 1] + 1 and text[end:] == "<|im_end|>"
        assert not any(c in text[start:end] for c in ("<|im_end|>", "</s>", "[INST]"))
    assert reply_examples(table.limit(0)).count() == conversation_digests(reply_examples(table.limit(0))).count() == 0


def test_a_template_whose_marks_could_overlap_is_refused(spark):
    try:
        Template(begin="<a<")._broken("")
    except ValueError:
        return
    raise AssertionError
