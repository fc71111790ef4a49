"""Token ids of whole texts, read from a tokenizer file inside Spark tasks."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pageforge.llm.textbytes import SpanHasher, ragged, text_slices

# The split of the byte-level BPE family: contractions, words, numbers, signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of characters that are never white space: ASCII letters and
# digits, and the two-byte Latin, Greek and Cyrillic ranges.
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0xC3, 0xE0)]] = True


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabularies write the 256 byte values."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes texts with a byte-level BPE ``tokenizers`` file.

    The ids equal those of the ``tokenizers`` library for the whole text: no
    special tokens are added, but their strings inside a text get their ids.
    Natural text repeats its words and a space before a word always opens a
    new piece of the split, so the distinct words of a few megabytes of text
    are encoded once and their ids are copied to every place.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self._special = {content.encode(): i for content, i in special.items()}
        byte = _printable_bytes()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self._token_bytes[i] = len(token)

    def _encode_bytes(self, data: np.ndarray) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(data.tobytes().decode("utf-8")), dtype="<u4")

    def _special_places(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, tuple[int, int]]:
        """Where strings of special tokens start: their end and id.  None crosses the end of its text."""
        raw, found = data.tobytes(), {}
        for content, i in self._special.items():
            at = raw.find(content)
            while at >= 0:
                end = at + len(content)
                if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, end, side="left"):
                    found[at] = end, i
                at = raw.find(content, at + 1)
        return found

    def encode_run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts in one array, and where each text's ids start and end."""
        special = self._special_places(data, offsets)
        if not special:
            return self._encode_plain(data, offsets)
        # The text between special tokens is encoded as if it stood alone.
        cuts = np.unique([*offsets, *special, *(end for end, _ in special.values())])
        ids, bounds = self._encode_plain(data, cuts)
        parts = [np.array([special[cut][1]], "<u4") if cut in special else ids[a:b] for cut, a, b in zip(cuts.tolist(), bounds, bounds[1:])]
        ends = np.append(0, np.cumsum([len(p) for p in parts]))
        return np.concatenate(parts), ends[np.searchsorted(cuts, offsets)]

    def _encode_plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, "<u4"), np.zeros(len(offsets), dtype=np.int64)
        opens = np.zeros(len(data), dtype=bool)
        opens[:-1] = (data[:-1] == 0x20) & _WORD_BYTE[data[1:]]
        first = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[first] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))
        _, place, word = np.unique(SpanHasher(data).hash(starts, ends), return_index=True, return_inverse=True)
        # Texts may begin with any byte; only words that open with a space can be joined.
        spaced = np.isin(starts[place], first, invert=True)
        order = np.argsort(~spaced, kind="stable")
        joined = place[order[: int(spaced.sum())]]
        lengths = (ends - starts)[joined]
        ids = [self._encode_bytes(data[ragged(starts[joined], lengths)])] if len(joined) else []
        counts = np.diff(np.searchsorted(np.cumsum(self._token_bytes[ids[0]]), np.cumsum(lengths)) + 1, prepend=0).tolist() if ids else []
        for i in place[order[len(joined) :]].tolist():
            ids.append(self._encode_bytes(data[starts[i] : ends[i]]))
            counts.append(len(ids[-1]))
        counts = np.array(counts, dtype=np.int64)
        pool_start = np.empty(len(place), dtype=np.int64)
        pool_count = np.empty(len(place), dtype=np.int64)
        pool_start[order], pool_count[order] = np.cumsum(counts) - counts, counts
        per_word = pool_count[word]
        out = np.concatenate(ids)[ragged(pool_start[word], per_word)]
        ends_at = np.append(0, np.cumsum(per_word))
        return out, ends_at[np.searchsorted(starts, offsets)]

    def encode_column(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Ids of every text of a column in order; a null text has none."""
        for first, last, data, offsets in text_slices(texts):
            ids, bounds = self.encode_run(data, offsets)
            for i in range(last - first):
                yield ids[bounds[i] : bounds[i + 1]]


@lru_cache(maxsize=2)
def encoder(path: str) -> TokenEncoder:
    """One encoder per worker and file."""
    return TokenEncoder(path)
