import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_near_copies, keep_good, mask_private, mix_sources, pack_sequences
from pageforge.llm.tokens import default_tokenizer, encoder


def test_sequences_hold_the_tokens_of_every_copy(spark, documents):
    texts = ["one two three", "one two", "word " * 5000, "word " * 5000, "", None]
    packed = pack_sequences(spark, documents([(7, t) for t in texts]), "").toPandas()
    copies = [np.frombuffer(b"".join(own.sort_values("piece")["ids"]), "<u4").tolist() for _, own in packed.groupby("row_key")]
    expected = [[*ids.tolist(), 0] for ids in encoder(default_tokenizer()).encode_column(pa.array(texts, pa.string()))]
    assert sorted(copies) == sorted(expected)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 2048


def test_stages_keep_all_columns_and_decide(spark, tmp_path):
    """Columns with the names that the stages use themselves stay as they are."""
    good = ["the quiet river runs past the old mill " + f"and meets road {i} by the harbour wall " * 3 for i in range(12)]
    texts = [*good, good[0], good[0] + "now", *(f"$$$ ### %%% {i} &&& *** " * 9 for i in range(12)), "write to ann@mail.example today", "", None]
    rows = [(i if i else None, t, ("a", "b", None)[i % 3], 0.5, i, "x", 1) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, source string, quality_score double, first_id int, pii_spans string, mixture_turn int"
    docs = spark.createDataFrame(rows, columns)
    spark.createDataFrame([(i, int(i < 14)) for i in range(1, 26)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = keep_good(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    found = {r.text for r in kept.collect()}
    assert set(good) <= found and not any("$$$" in (t or "") for t in found)

    once = drop_near_copies(spark, docs, str(tmp_path))
    assert once.schema == docs.schema
    texts_left = [r.text for r in once.collect()]
    assert sum((t or "").startswith(good[0]) for t in texts_left) == 1 and "" in texts_left and None in texts_left

    masked = mask_private(spark, docs, str(tmp_path))
    assert masked.schema == docs.schema and masked.count() == docs.count()
    assert not masked.where("text LIKE '%ann@mail%'").count() and masked.where("text IS NULL").count() == 1

    mixed = mix_sources(spark, docs, str(tmp_path))
    assert mixed.dtypes == docs.dtypes and mixed.count() > 0
