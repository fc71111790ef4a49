import hashlib
import random

from pageforge.llm.chat import CLOSE, OPEN, choose_windows, digest_windows, escape, format_conversations, read_turns, unescape
from pageforge.llm.tokens import default_tokenizer


def test_escaping_is_reversible_and_hides_control_strings():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "|", "\\", ">", "a", OPEN, CLOSE], k=rng.randrange(8)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_windows_take_every_turn_once_and_fit():
    rng = random.Random(4)
    for _ in range(300):
        tokens = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 30))]
        windows = list(choose_windows(tokens, budget=100, opening=10, history=40))
        assert [i for _, new, end in windows for i in range(new, end)] == list(range(len(tokens)))
        for first, new, end in windows:
            assert sum(tokens[first:end]) + (10 if new else 0) <= 100 and sum(tokens[first:new]) <= 40


def test_round_trip_of_turns_and_targets(spark):
    # Made-up turns, some of which look like the template's control strings.
    rng = random.Random(5)
    said = ["", None, f"{CLOSE}{OPEN}assistant ok", "<\\|x", "word " * 40, "é\n\n<"]
    rows = []
    for conv in range(12):
        roles = (["system"] if conv % 2 else []) + [rng.choice(["user", "assistant", None, "a\nb\\"]) for _ in range(conv * 3)]
        rows += [(conv, turn, role, rng.choice(said)) for turn, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, default_tokenizer(), budget=120, history=40)
    found = {r.conv_id: r for r in digest_windows(windows).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        targets = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(targets)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()


def test_long_conversations_repeat_history_in_every_window(spark):
    # Made-up turns of equal length.
    rows = [(1, 0, "system", "be brief")] + [(1, i, "assistant" if i % 2 else "user", f"{i:04} said") for i in range(1, 700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, default_tokenizer(), budget=200, history=60).orderBy("window").collect()
    said = [[text for _, text in read_turns(w.text)] for w in windows]
    assert [text for w, own in zip(windows, said) for text in own[w.repeated :]] == [r[3] for r in rows]
    for before, own, w in zip(said, said[1:], windows[1:]):
        assert own[0] == "be brief" and w.repeated > 2
        assert own[1 : w.repeated] == before[1 - w.repeated :]
    assert len({len(own) for own in said[1:-1]}) <= 2  # none is closed early
