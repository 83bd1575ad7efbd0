"""The piece tokenizer against the sentencepiece library, on texts made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from postlytics.llm.piece_bpe import WordTable, decode_documents, decode_pieces, encode_pieces, encode_slice, pieces_of, read_model

ODD = [None, "", " ", "  ", " a", "a ", "\n\n x", "▁a b", "▁▁", "x▁", "héllo ﬁ Ａ\xa0x　y\tz", "\0a", "日本語テキスト 😀", "<s> <0x0A> <unk>", "a" * 3000, "ab" * 40 + "  " * 50, "a     b  c   d"]


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_random_texts_and_ids_as_the_library_does(model):
    own, pieces, rng = SentencePieceProcessor(model_proto=model), pieces_of(model), random.Random(5)
    texts = ["".join(rng.choice(" abétheing▁\n😀ﬁ0<>") for _ in range(rng.randrange(120))) for _ in range(2000)]
    assert encode_slice(pa.array(texts), WordTable(pieces)).to_pylist() == own.encode(texts)
    # Ids of bytes give malformed text.
    ids = [[rng.choice([rng.randrange(3, 259), rng.randrange(3, 32000)]) for _ in range(rng.randrange(12))] for _ in range(2000)]
    assert decode_pieces(pa.array(ids, pa.list_(pa.int32())), pieces).to_pylist() == [own.decode(x) for x in ids]


def test_documents_round_trip(spark, model):
    own = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(ODD * 2)], "doc_id long, text string, word string, tokens int").repartition(3)
    encoded = encode_pieces(docs, model)
    assert encoded.columns == docs.columns
    decoded = decode_documents(encoded, model, text="back").collect()
    assert len(decoded) == 2 * len(ODD)
    for row in decoded:
        assert row.tokens == own.encode(row.text or "")
        assert row.back == own.decode(row.tokens)
    assert encode_pieces(docs.limit(0), model).count() == 0
