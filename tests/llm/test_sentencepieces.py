"""The piece codec against the SentencePiece library."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ivory.llm.sentencepieces import PieceCodec, encode_and_decode


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(model):
    """Made-up texts: random letters, pieces in random order, runs of spaces, rare characters and long words."""
    codec, draw = PieceCodec.load(model), random.Random(8)
    kinds = ["thersin", "ab =-\n\t.01é▁日 ", [p.replace("▁", " ") for p in codec.pieces[259:]], [chr(i) for i in range(1, 0xD800)]]
    texts = ["".join(draw.choices(draw.choice(kinds), k=draw.randint(1, 30))) for _ in range(3000)]
    return texts + [" " * n + "a" * (n % 2) for n in range(40)] + ["", "\0", "<s> <0x0A>", "xqzj" * 9000, "thersin" * 9000, "=" * 999]


def test_ids_and_texts_equal_the_librarys(model, texts):
    codec, library = PieceCodec.load(model), SentencePieceProcessor(model_file=model)
    for text in texts:
        ids, written = codec.encode(text)
        assert ids == library.encode(text), text[:99]
        assert written == ",".join(map(str, ids)) and codec.decode(ids) == library.decode(ids)


def test_one_row_for_each_document(spark, model, texts):
    library = SentencePieceProcessor(model_file=model)
    rows = [(i, text, "?") for i, text in enumerate([None, *texts[:50], *texts[-6:]])]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, n_tokens string")
    found = encode_and_decode(docs, model).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        ids = library.encode(rows[row.doc_id][1] or "")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), library.decode(ids))]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *digests)
    assert encode_and_decode(docs.limit(0), model).count() == 0
