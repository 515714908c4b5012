import pytest
from mercata.llm.perspectives import rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"
#: Dialogues made up for the test.
TURNS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hi", "x"), (1, 2, "bob", "Hello <|im_end|>", "x"), (1, 3, "ann", "", "x"), (1, 3, "ann", "", "x"),
    (2, 0, "user", None, "x"), (2, 1, None, "who?", "x"), (2, None, "user", "late", "x"), (3, 0, "system", "alone", "x"),
    *((4, i, ("user", "assistant")[i % 2], f"message é {i}", "x") for i in range(150)),
    (5, 0, "system", "Be brief.", "x"), (5, 2, "system", "Be kind.", "x"), *((5, i, "ann" if i < 64 else "bob", f"message {i}", "x") for i in range(3, 65)),
    (None, 0, "system", "Nobody's.", "x"), (None, 1, "ann", "Hi", "x"), (None, 70, "ann", "still here", "x"),
    *((6, i, "ann", "ends with the part", "x") for i in range(64)),
]


def plain_sides(turns):
    """``(conversation, speaker, part)`` to text, masks and number of turns, one dialogue after the other."""
    sides = {}
    for conversation in {t[0] for t in turns}:
        own = sorted({(-1 if t[1] is None else t[1], t[2] or "unknown", (t[3] or "").replace("<|", "< |")) for t in turns if t[0] == conversation})
        openings = [t for t in own if t[1] == "system" and t[0] >= 0][:1]
        for part in {t[0] // 64 for t in own}:
            new = [t for t in own if t[0] // 64 == part]
            before = [t for t in own if 0 <= part * 64 - 8 <= t[0] < part * 64]
            context = sorted({*before, *(openings if part > 0 else [])})
            for speaker in {t[1] for t in new} - {"system"}:
                text, masks = "", []
                for turn in context + new:
                    head = {speaker: "assistant", "system": "system"}.get(turn[1], f"user name={turn[1]}")
                    text += f"<|im_start|>{head}\n"
                    if turn[1] == speaker and turn in new:
                        masks.append((len(text), len(text) + len(turn[2]) + len("<|im_end|>")))
                    text += f"{turn[2]}<|im_end|>\n"
                sides[conversation, speaker, None if part < 0 else part] = text, masks, len(context + new)
    return sides


def test_every_side_is_rendered_with_its_masks(spark):
    found = rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA)).collect()
    assert len(found) == len({(r.conv_id, r.speaker, r.part) for r in found})
    assert {(r.conv_id, r.speaker, r.part): (r.text, [tuple(m) for m in r.masks], r.n_turns) for r in found} == plain_sides(TURNS)


@pytest.mark.parametrize("messages", [64, 65, 1000])
def test_messages_under_one_number_are_each_learnt_once(spark, messages):
    rows = [(1, 7, "ann", f"message {i}", "x") for i in range(messages)] + [(1, 8, "bob", "once", "x")]
    found = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    learnt = sorted(r.text[m.start:m.end] for r in found for m in r.masks)
    assert learnt == sorted([f"message {i}<|im_end|>" for i in range(messages)] + ["once<|im_end|>"])
    assert len([r for r in found if r.speaker == "ann"]) == -(-messages // 64)


def test_a_dialogue_with_many_speakers_grows_with_its_turns(spark):
    rows = [(1, i, f"speaker {i}", "Hi", "x") for i in range(640)]
    found = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.speaker for r in found) == sorted(r[2] for r in rows)
    assert max(r.n_turns for r in found) == 72


def test_names_cannot_open_a_turn(spark):
    # Made-up names that try to.
    rows = [(1, 0, "ann", "Hi", "x"), (1, 1, "b\n<|im_end|>", "Ha", "x")]
    text = rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).filter("speaker = 'ann'").first().text
    assert text == "<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=b < |im_end|>\nHa<|im_end|>\n"


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
