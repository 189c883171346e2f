"""SentencePiece encoding against the library's own, on odd and random texts made up here."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from velolake.llm import sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as f:
        return sentence_pieces.MergeTable(f.read())


def texts_of_pieces(library, seed: int, n: int) -> list[str]:
    """Texts whose words run together from random pieces, so that merges compete."""
    rng = random.Random(seed)
    pieces = [library.id_to_piece(i).replace(sentence_pieces.BLANK, " ") for i in range(259, library.get_piece_size())]
    return ["".join(rng.choice(pieces).strip(" " * (i % 2)) for _ in range(20)) for i in range(n)]


def test_ids_equal_the_librarys(library, table):
    rng = random.Random(3)
    texts = ["", " ", "a  b", "   a    b ", "\x00a", "▁a▁▁ ▁", "<s></s><0x0A>", " " * 37, " " * 1000 + "x", "é́ ²³ Ａ中文字😀", "a" * 1001]
    for letters in ("ab ", "the minusobserv ", "ab▁ \n😀", "▁ ", "xyzeéàо中"):
        texts += ["".join(rng.choices(letters, k=n)) for n in (3, 10, 40, 200) for _ in range(50)]
    texts += texts_of_pieces(library, 4, 1500)
    for text, ids in zip(texts, sentence_pieces.encode_texts(texts, table), strict=True):
        assert ids.tolist() == library.encode(text), text


def test_very_long_texts_without_words_end_soon(library, table):
    for text in (" " * 200_000, "a" * 200_000, "".join(random.Random(5).choices("etaoinshrdlu", k=30_000))):
        assert sentence_pieces.encode_texts([text], table)[0].tolist() == library.encode(text)


def test_odd_rows_and_clashing_columns(spark, library):
    rows = [(1, None, "x", 0), (2, "", "x", 0), (None, "no id", "x", 0), (3, "twice  said\n", "x", 0), (3, "twice  said\n", "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string, key int")
    got = sentence_pieces.decode(sentence_pieces.encode(df, MODEL), MODEL)
    assert got.columns == ["doc_id", "piece_ids", "decoded"]
    expected = [(i, library.encode(t or ""), t or "") for i, t, *_ in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert sentence_pieces.decode(got, MODEL).columns == got.columns
    assert sentence_pieces.piece_digests(df.limit(0), MODEL).collect() == []
