"""Conversation repair against an exhaustive search of all edits."""

import hashlib
import random
import re

import pytest

from pageforge.llm import structure

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns, most_inserts=3):
    """All (cost, edits, repaired turns) of up to a few inserts, by trying everything."""
    out = []

    def go(at, cost, audit, turns_out, inserts):
        if at == len(turns) and SOUND.fullmatch("".join(r[:1] or "?" for r, _ in turns_out)):
            out.append((cost, audit, tuple(turns_out)))
        if inserts < most_inserts:
            for role in ("user", "assistant"):
                go(at, cost + 2, audit + "I", [*turns_out, (role, "")], inserts + 1)
        if at < len(turns):
            role, text, fault = turns[at]
            go(at + 1, cost + 3, audit + "D", turns_out, inserts)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                go(at + 1, cost + more, audit + "K", [*turns_out, (role, text)], inserts)
                for new in ("user", "assistant"):
                    go(at + 1, cost + more + 2, audit + "R", [*turns_out, (new, text)], inserts)

    go(0, 0, "", [], 0)
    return out


def with_faults(turns):
    seen, out = set(), []
    for role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "none" if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def conversations(rng, count):
    """Made-up turns with all kinds of damage."""
    roles, texts = ["system", "user", "assistant", "user", "assistant", None, "tool", ""], ["Hi.", "Why?", "yes", "", None, "\t\n", "No! ", "été…", "Ok."]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for _ in range(count)]


def test_repairs_are_the_cheapest(spark):
    made = conversations(random.Random(5), 60)
    made.append([("user", "Hi."), ("assistant", "Yo.")] * 2)
    rows = [(i, t, role, text, "x", 0) for i, turns in enumerate(made) for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, first int")
    summary, repaired = structure.repair_conversations(df)
    found = {r.conv_id: r for r in summary.collect()}
    texts = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(found) == {i for i, turns in enumerate(made) if turns}
    for i, turns in enumerate(made):
        if turns:
            own = with_faults(turns)
            cost, audit, kept = min(every_repair(own))
            assert (found[i].cost, found[i].audit, tuple(texts.get(i, []))) == (cost, audit, kept)
            faults = [f for *_, f in own]
            assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            marks = [r[:1] for r, *_ in own]
            assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(marks, marks[1:]))
            assert found[i].gaps == 0


@pytest.mark.parametrize("seed", range(3))
def test_blocks_do_not_change_a_repair(seed, monkeypatch):
    codes = "".join(random.Random(seed).choices("aehdhilmp", k=300))
    structure.lightest_repair.cache_clear()
    whole = structure.lightest_repair(codes)
    structure.lightest_repair.cache_clear()
    monkeypatch.setattr(structure, "_BLOCK", 7)
    assert structure.lightest_repair(codes) == whole
    structure.lightest_repair.cache_clear()


def test_odd_turn_numbers_and_long_conversations(spark):
    rows = [(1, None, "user", "A."), (1, 3, "assistant", "B."), (1, 7, "user", "C."), (1, 7, "assistant", "D."), (None, None, None, None)]
    rows += [(2, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    summary, repaired = structure.repair_conversations(df)
    found = {r.conv_id: r for r in summary.collect()}
    # Turns with one number are ordered by role.
    assert (found[1].gaps, found[1].cost, found[1].audit) == (3, 4, "KKIKKI")
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 0, "K" * 3000)
    assert (found[None].gaps, found[None].blank, found[None].audit) == (0, 1, "D")
    digests = {r.of_conv: r.sha256 for r in structure.digest_turns(repaired).collect()}
    text = "\n".join(f"{role}:{text}" for _, _, role, text in rows[5:])
    assert digests[2] == hashlib.sha256(text.encode()).hexdigest()
    assert set(digests) == {1, 2}


def test_no_turns(spark):
    summary, repaired = structure.repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert summary.count() == repaired.count() == structure.digest_turns(repaired).count() == 0
