"""Find and mask personal data with rules and a weakly supervised classifier.

Strict patterns give the certain spans.  Looser patterns propose further
candidates, on which several imprecise labelers vote: format rules, lists of
known prefixes and endings, and the words around the span.  Expectation
maximisation over the vote counts of the whole corpus estimates how reliable
each labeler is, and a logistic span classifier trained on the resulting
probabilities decides which candidates are added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails at its first digit fails at its later ones too, so each run is tried once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each ``@`` is looked at once, so time is linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield Span(start, 0, done)
        at = text.find("@", max(at + 1, done))


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    """Certain personal data: addresses, IPs, card numbers and international phone numbers."""
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += (Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_small(p) for p in m.groups()))
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        found += (Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    return sorted(found)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


# Looser shapes of the same kinds.
_LOOSE = (
    re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{1,63}){1,4}"),
    None,
    re.compile(r"(?<![0-9A-Za-z.-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,4}(?![0-9A-Za-z-])"),
    re.compile(r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{2,4}[ -]?[0-9]{2,5}(?:[ -][0-9]{1,4})?(?![0-9A-Za-z-])"),
)
# First digits of the large card networks, and common endings of mail domains.
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
MAIL_ENDINGS = ("com", "de", "edu", "es", "eu", "fr", "gov", "io", "net", "org", "uk")
# Words that often stand near personal data of each kind, and words that speak against it.
NEAR_WORDS = (
    ("mail", "contact", "write", "correo", "courriel"),
    ("server", "host", "address"),
    ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    ("phone", "call", "tel", "mobile", "fax", "anruf", "appel"),
)
AGAINST_WORDS = ("isbn", "order", "page", "version", "serial", "article", "invoice", "id")
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Candidate:
    span: Span
    votes: tuple[int, ...]  # per labeler: 1 for personal data, 0 against, 2 no opinion
    traits: tuple[int, ...]

    def code(self) -> str:
        return "".join(map(str, (self.span.kind, *self.votes, *self.traits)))


def candidates(text: str) -> list[Candidate]:
    """Spans that may be personal data beyond the strict ones, with the labelers' votes."""
    if not _DIGIT.search(text) and "at" not in text:
        return []
    out = []
    for kind, pattern in enumerate(_LOOSE):
        if pattern is None or (kind == 0 and "(at)" not in text and "[at]" not in text):
            continue
        for m in pattern.finditer(text):
            digits, found = _digits(m[0]), m[0]
            near = {w.lower() for w in _WORDS.findall(text[max(0, m.start() - 30) : m.start()] + " " + text[m.end() : m.end() + 15])}
            if kind == 0:
                rule, known = 1, int(found.rstrip().lower().endswith(MAIL_ENDINGS))
            elif kind == 2:
                rule, known = int(luhn(digits)), int(digits.startswith(CARD_PREFIXES))
            else:
                rule, known = int(9 <= len(digits) <= 12), 1 if found[0] == "(" else 2
            context = 0 if near.intersection(AGAINST_WORDS) else 1 if near.intersection(NEAR_WORDS[kind]) else 2
            traits = (int(len(digits) == 16), int(" " in found or "-" in found), int(len(set(digits)) > 4))
            out.append(Candidate(Span(m.start(), kind, m.end()), (rule, known, context), traits))
    return out


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span classifier and the estimated reliability of each labeler."""

    weights: np.ndarray
    reliability: np.ndarray

    def accepts(self, code: str) -> bool:
        return float(_features(code) @ self.weights) >= 0


def _features(code: str) -> np.ndarray:
    """One-hot form of a candidate's code, and a constant."""
    out = np.zeros(4 * len(code) + 1)
    out[[4 * i + int(c) for i, c in enumerate(code)]] = 1
    out[-1] = 1
    return out


def fit_span_model(codes: list[str], counts: np.ndarray, rounds: int = 50) -> SpanModel:
    """Estimate labeler reliabilities, then train the classifier on their verdicts.

    ``codes`` are the distinct vote patterns of the corpus and ``counts`` how
    often each occurs.  A labeler's reliability is its chance to vote right
    when it has an opinion; it starts at 0.7 and a third of a pseudo-count
    keeps rare labelers near that.
    """
    labelers = 3
    if not codes:
        return SpanModel(np.append(np.zeros(4 * (1 + labelers + 3)), -1.0), np.full(labelers, 0.7))
    votes = np.array([[int(c) for c in code[1 : 1 + labelers]] for code in codes])
    says, counts = votes != 2, np.asarray(counts, dtype=float)
    right, prior = np.full(labelers, 0.7), 0.5
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + np.where(says, np.where(votes == 1, 1, -1) * np.log(right / (1 - right)), 0).sum(1)
        chance = 1 / (1 + np.exp(-odds))
        agrees = np.where(votes == 1, chance[:, None], 1 - chance[:, None]) * says * counts[:, None]
        strength = 0.05 * counts.sum() + 1
        right = np.clip((agrees.sum(0) + 0.7 * strength) / ((says * counts[:, None]).sum(0) + strength), 0.55, 0.95)
        prior = float(np.clip((chance @ counts + 1) / (counts.sum() + 2), 0.1, 0.9))
    x, share = np.array([_features(c) for c in codes]), counts / counts.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ (share * (guess - chance)) + 1e-4 * weights)
    return SpanModel(weights, right)


def train_span_model(docs: DataFrame) -> SpanModel:
    """Count the vote patterns of all documents and fit the span classifier.

    A pattern is a short code of bounded variety (at most a few thousand), so
    only a small table of counts reaches the driver at any corpus size.
    """

    @F.pandas_udf("array<string>")
    def codes(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda t: [c.code() for c in candidates(t)])

    patterns = docs.select(F.explode(codes(F.col("text").cast("string"))).alias("code")).groupBy("code").count().orderBy("code").toPandas()
    return fit_span_model(patterns["code"].tolist(), patterns["count"].to_numpy())


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Strict spans, and the same with accepted candidates that overlap none of them."""
    strict = strict_spans(text)
    spans, taken = list(strict), []
    for start, end in sorted((s.start, s.end) for s in strict):
        if taken and start < taken[-1][1]:
            before = taken.pop()
            start, end = before[0], max(end, before[1])
        taken.append((start, end))
    for c in candidates(text):
        place = bisect_left(taken, (c.span.end, 0))
        if model.accepts(c.code()) and (not place or taken[place - 1][1] <= c.span.start):
            spans.append(c.span)
            taken.insert(place, (c.span.start, c.span.end))
    return strict, sorted(spans)


SPANS = "array<struct<kind:string,start:long,end:long,certain:boolean>>"


def find_personal_data(docs: DataFrame, model: SpanModel, spans: str = "pii_spans") -> DataFrame:
    """All columns of ``docs`` and the personal data of each whole text.

    Spans count code points, end exclusive, in order of start and kind;
    ``certain`` marks those of the strict patterns.  A null or empty text has
    none.
    """

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        def rows(text: str) -> list[dict]:
            strict, found = all_spans(text, model)
            sure = set(strict)
            return [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "certain": s in sure} for s in found]

        return texts.fillna("").map(rows)

    return docs.withColumn(spans, find(F.col("text").cast("string")))


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans are masked as one, named after the first.  ``n_chars``
    is brought up to date when present; a null text stays null.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        def masked(text: str | None) -> str | None:
            if text is None:
                return None
            out, done = [], 0
            for start, kind, end in all_spans(text, model)[1]:
                if start >= done:
                    out += [text[done:start], f"[{KINDS[kind].upper()}]"]
                done = max(done, end)
            return "".join([*out, text[done:]]) if out else text

        return texts.map(masked, na_action=None)

    docs = docs.withColumn("text", mask(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs
