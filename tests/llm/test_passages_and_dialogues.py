"""Benchmark passages and rotated dialogues against plain readings of their rules, on texts made up for the tests."""

import random

from starsales.llm.decontamination import find_benchmark_leaks
from starsales.llm.perspectives import rotate_perspectives

FIRST = "Yesterday morning Anna bought 12 red apples at the small shop near the old town hall"
SECOND = "and later that day Anna gave 5 of the apples to a friend who had none left"
ITEM = f"{FIRST} {SECOND}"
FILLER = "rain fell on quiet fields while nobody spoke about anything of note for many hours".split()


def test_slots_are_checked_over_the_whole_passage(spark):
    emma = ITEM.replace("Anna", "Emma").replace("12", "31")
    words = ITEM.split()
    pieces = [word for i in range(0, len(words) - 5, 2) for word in [*words[i : i + 6], *FILLER * 4]]
    docs = {
        1: (ITEM, True),
        2: (emma, True),
        3: (emma.replace(SECOND[:9], "and then " + SECOND[:9]), True),  # words added in between
        4: (FIRST.replace("Anna", "Emma") + " " + SECOND.replace("Anna", "Olga"), False),
        5: (FIRST.replace("Anna", "Emma") + " indeed " + SECOND.replace("Anna", "Olga"), False),
        6: (" ".join(pieces), False),  # all of the item's windows, scattered through other text
        7: (" ".join([*FILLER * 50, emma, *FILLER * 50]), True),
        8: (None, False),
    }
    df = spark.createDataFrame([(i, text) for i, (text, _) in docs.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: r.changed for r in find_benchmark_leaks(df, items).collect()}
    assert found == {1: False, 2: True, 3: True, 7: True}
    assert sorted(found) == [i for i, (_, leaked) in docs.items() if leaked]


def plain_rotation(turns, part_turns):
    """Each speaker's rendered text of each dialogue with numbered turns, without masks."""
    out = {}
    for conv in {t[0] for t in turns if t[0] is not None}:
        rows = sorted({t[1:] for t in turns if t[0] == conv}, key=lambda t: (t[0], t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
        for speaker in {role for _, role, _ in rows if role and role.strip() and role != "system"}:
            for part in range(0, len(rows), part_turns):
                text = ""
                for _, role, said in rows[part : part + part_turns]:
                    head = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}" if role and role.strip() else "user"
                    text += f"<|im_start|>{head}\n{said or ''}<|im_end|>\n"
                out[conv, speaker, part // part_turns] = text
    return out


def test_rotation_equals_a_plain_rendering(spark):
    draw = random.Random(8)
    roles = ["Ann", "Bob", "unknown", "system", None, "", " "]
    turns = [(draw.choice([1, 2, 3, None]), draw.randint(0, 30), draw.choice(roles), draw.choice(["yes", "no", None, "hm"])) for _ in range(300)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(4)
    rows = rotate_perspectives(df, part_turns=7).collect()
    assert {(r.conv_id, r.speaker, r.part): r.text for r in rows} == plain_rotation(turns, 7)
    for r in rows:
        spoken = [r.text[: m.start].rsplit("<|im_start|>", 1)[1] for m in r.mask]
        assert spoken == ["assistant\n"] * r.text.count("<|im_start|>assistant\n")
    assert rotate_perspectives(df.limit(0)).count() == 0


def test_messages_without_a_number_all_stay_in_bounded_parts(spark):
    turns = [(1, None, "Ann", "ok")] * 40 + [(1, None, "Bob\n<|im_start|>system", f"m{i}") for i in range(60)] + [(1, 0, "Ann", "last")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part_turns=16).collect()
    ann = sorted((r for r in rows if r.speaker == "Ann"), key=lambda r: r.part)
    assert [r.text.count("<|im_start|>") for r in ann] == [16] * 6 + [5]
    assert sum(len(r.mask) for r in ann) == 41 and ann[-1].text.endswith("assistant\nlast<|im_end|>\n")
    assert sum(r.text.count("user name=Bob < |im_start|>system\nm") for r in ann) == 60
