import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pageforge.llm.packing import pack, piece_lengths, sum_of_squares, token_pieces
from pageforge.llm.tokens import default_tokenizer, encoder

ODD_TEXTS = [
    "", None, " ", "  ", "a", " lead", "trail ", "a  b   c \n\n  d\t e  ", "it's 'll x's", "<|endoftext|> is text",
    "Élan vital, été là 123 4567", "a \x1c b", "日本語 テキスト 𝒳", "x" * 3000, "word " * 2500,
]


def test_ids_equal_those_of_the_tokenizer_library():
    reference = Tokenizer.from_file(default_tokenizer())
    expected = [reference.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    found = [ids.tolist() for ids in encoder(default_tokenizer()).encode_column(pa.array(ODD_TEXTS, pa.string()))]
    assert found == expected


@pytest.mark.parametrize("tokens, expected", [(1, [1]), (8, [8]), (9, [1, 8]), (16, [8, 8]), (21, [5, 8, 8])])
def test_only_the_first_piece_is_shorter(tokens, expected):
    assert piece_lengths(tokens, 8) == expected


def test_sum_of_squares_fills_sequences_without_overlap():
    lengths = np.sort(np.random.default_rng(1).integers(1, 65, 4000))[::-1]
    sequence, offset = sum_of_squares(lengths, 64)
    used = np.zeros((sequence.max() + 1, 64), dtype=int)
    for s, o, n in zip(sequence, offset, lengths):
        used[s, o : o + n] += 1
    assert used.max() == 1
    assert (np.diff(used, axis=1) <= 0).all()  # no gap before a piece
    assert len(used) <= np.ceil(lengths.sum() / 64) * 1.01 + 1


def test_every_document_is_placed_once_and_whole(documents):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "  "), (None, "no id")]
    pieces = token_pieces(documents(rows), default_tokenizer(), capacity=512, keep_ids=True)
    placed = pack(pieces, rows=len(rows), capacity=512, group_rows=8).toPandas()
    assert placed["piece"].eq(0).sum() == len(rows)
    reference = encoder(default_tokenizer())
    for doc_id, text in enumerate(ODD_TEXTS):
        own = placed[placed["doc_id"] == doc_id].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4")
        assert ids.tolist() == [*next(reference.encode_column(pa.array([text], pa.string()))), 0]
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["ids_crc32"].tolist() == [zlib.crc32(b) for b in own["ids"]]
    for _, group in placed.sort_values("offset").groupby("sequence_id"):
        assert group["offset"].tolist() == (group["length"].cumsum() - group["length"]).tolist()
        assert group["length"].sum() <= 512


def test_empty_table(documents):
    assert pack(token_pieces(documents([]), default_tokenizer()), rows=0).count() == 0
