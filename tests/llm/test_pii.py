import random
import re

from pageforge.llm.pii import KINDS, find_personal_data, luhn, mask_personal_data, strict_spans, train_span_model

# All addresses and numbers here are made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(out)


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(7)
    parts = ["a@b.c", "@", "x.y", "1.2.3.4", "256.1.1.1", "4111 1111 1111 1111", "+49 (30) 123-4567", "+", " ", "-", ".", "00", "é", "7", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        assert [tuple(s) for s in strict_spans(text)] == plain_spans(text), text


def test_odd_texts_and_masking(documents):
    texts = ["write to ann@mail.example.com now", "call (030) 1234 5678 phone", "card 4111-1111-1111-1111", "", None, "clean words only", "a" * 200_000 + "@", "1" * 200_000]
    docs = documents(list(enumerate(texts)))
    model = train_span_model(docs)
    found = {r.doc_id: r.pii_spans for r in find_personal_data(docs, model).collect()}
    assert [s.kind for s in found[0]] == ["email"] and [s.kind for s in found[2]] == ["card"]
    assert all(not found[i] for i in (3, 4, 5, 6, 7))
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, model).collect()}
    assert masked[0] == "write to [EMAIL] now" and masked[4] is None and masked[5] == texts[5]
    assert find_personal_data(documents([]), train_span_model(documents([]))).count() == 0
