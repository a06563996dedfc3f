"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random

import pytest

from panelcast.llm import conversation_repair as repair

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ANSWER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def exhaustive(turns):
    """Cost, letters and repaired turns by keeping many whole strings for each place in the pattern."""
    best = {"": [(0, "", ())]}

    def inserted(best):
        for _ in range(2):
            for place, found in list(best.items()):
                best.setdefault(ANSWER[place], []).extend(
                    (cost + 5, edits + "I", kept + ((NAMES[ANSWER[place]], ""),)) for cost, edits, kept in list(found))
        return {place: sorted(set(found))[:8] for place, found in best.items()}

    for role, text, fault in turns:
        new = {}
        for place, found in inserted(best).items():
            for cost, edits, kept in found:
                new.setdefault(place, []).append((cost + 2, edits + "D", kept))
                if fault in ("", "cut"):
                    more = cost + 5 * (fault == "cut")
                    if (place, role[:1]) in AFTER:
                        new.setdefault(AFTER[place, role[:1]], []).append((more, edits + "K", kept + ((role, text),)))
                    new.setdefault(ANSWER[place], []).append((more + 1, edits + "R", kept + ((NAMES[ANSWER[place]], text),)))
        best = {place: sorted(set(found))[:8] for place, found in new.items()}
    ends = inserted(best)
    return min(ends.get("", []) + ends.get("a", []))


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        role, text = role or " " if role is None else role, " " if text is None else text
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not end else "again" if (role, text) in seen else "cut" if end not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    return found


@pytest.fixture(scope="module")
def conversations():
    """Random turns with every fault; text ``b`` sorts after ``a`` by its digest too, so equal turn numbers are avoided."""
    chance = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", None], ["Yes.", "No!", "Why?", "so then", "", " \n", "Étage. \t", None]
    found = {i: [(t * (1 + i % 2), chance.choice(roles), chance.choice(texts)) for t in range(chance.randrange(1, 12))] for i in range(80)}
    return found | {100: [(None, "user", "Hello.")], 101: [(0, "system", "Be brief."), (1, "user", "Hi."), (4, "assistant", "Hello.")]}


def test_reports_and_turns_equal_an_exhaustive_search(spark, conversations):
    rows = [(conv, *turn, "x", 1) for conv, turns in conversations.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string, number int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in (*conversations, 999, 999)], "conv_id long")
    reports = {r.conv_id: r for r in repair.repair_report(df, also=ids).collect()}
    turns = {}
    for r in repair.repaired_turns(df).collect():
        turns.setdefault(r.conv_id, {})[r.turn] = (r.role, r.text)
    assert reports.keys() == conversations.keys() | {999}
    for conv, own in conversations.items():
        marked = faults(own)
        cost, edits, kept = exhaustive(marked)
        numbers = [t for t, _, _ in own if t is not None]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(marked, marked[1:])]
        expected = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(f == kind for _, _, f in marked) for kind in ("blank", "again", "cut")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())
        assert tuple(reports[conv])[1:] == expected, own
        assert [turns.get(conv, {})[i] for i in range(len(kept))] == list(kept)
    assert tuple(reports[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_an_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_report(empty).count() == repair.repaired_turns(empty).count() == 0


def test_stretches_joined_equal_one_search():
    chance = random.Random(3)
    for _ in range(60):
        turns = [(t, chance.choice("suuaat"), chance.randrange(4)) for t in range(chance.randrange(1, 40))]
        whole = repair._report([repair._searched(turns, [repair._EMPTY])])
        cuts = range(0, len(turns), chance.randrange(1, 7) or 1)
        size = cuts.step
        parts = [repair._searched(turns[i : i + size], repair._PLACES) for i in cuts]
        assert repair._report(parts) == whole


def test_trails_compare_like_strings_even_if_all_hashes_collide():
    chance = random.Random(1)
    for collide in (False, True):
        trails, strings = repair.Trails(), {0: ""}
        for _ in range(300):
            parent = chance.choice(list(strings))
            letter = chance.choice("DK")
            node = trails.grown(parent, letter)
            if collide:
                trails.code[node] = 0
            strings[node] = strings[parent] + letter
        for _ in range(2000):
            a, b = chance.choice(list(strings)), chance.choice(list(strings))
            assert trails.less(a, "", b, "") == (strings[a] < strings[b])
            assert trails.text(a) == strings[a]
