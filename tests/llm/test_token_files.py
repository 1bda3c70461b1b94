"""Token files against the tokenizer library and exact round trips; all texts are made up."""

import random

import numpy as np
import pytest

from aistrail.llm import token_files
from aistrail.llm.text import tokenizer_file
from aistrail.llm.tokens import load_tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def test_numbers_survive_packing():
    draw = np.random.default_rng(2)
    edges = np.array([0, 255, 256, 2**16 - 1, 2**16, 2**24 - 1, 2**24, 2**32 - 1])
    for count in range(10):
        numbers = draw.choice(edges, count)
        control, data = token_files.pack_numbers(numbers)
        assert len(control) == -(-count // 4)
        assert (token_files.unpack_numbers(control, data, count) == numbers).all()


def test_pieces_encode_like_whole_texts(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "MOST_PIECES", 100)
    tokenizer, draw = load_tokenizer(vocabulary), random.Random(3)
    ids = token_files.PieceIds(vocabulary, "<u4")
    parts = ["Größe", " word", ", ", *"ab1'!. \n\t\r", "\xa0", "　", "\x1c", "\x85", "​", "é", "漢", "<|endoftext|>", "'s", "  ", "\nWord", "%%%", ".'", "$!"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        found = b"".join(ids[piece] for piece in token_files.PIECE.findall(text))
        assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_known_parts_are_not_encoded_again(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "MOST_PIECES", 4)
    ids = token_files.PieceIds(vocabulary, "<u4")
    expected = ids.tokenizer.encode("\nWord%%% 12", add_special_tokens=False).ids
    for piece in ("\n", "%%%", " 12", " é1"):
        ids[piece]
    ids.tokenizer = None  # all but merging letters would fail from here on
    found = ids["\nWord%%%"] + ids[" 12"]
    assert np.frombuffer(found, "<u4").tolist() == expected


def test_known_words_are_not_merged_again_with_marks(vocabulary):
    ids = token_files.PieceIds(vocabulary, "<u4")
    expected = ids.tokenizer.encode(" größer,", add_special_tokens=False).ids
    ids[" größer"], ids[","]
    ids.merge = None  # merging letters would fail from here on
    assert np.frombuffer(ids[" größer,"], "<u4").tolist() == expected


def test_documents_come_back_in_order(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    texts = {7: "one two", 3: None, 5: "", 1: "word " * 200, 9: "é 漢字 <|endoftext|>", 4: "one two"}
    rows = [(doc_id, text, 0, 0) for doc_id, text in texts.items()] + [(7, "one two", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Part int, start int")
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary)
    found = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [row["doc_id"] for row in found] == [1, 3, 4, 5, 7, 7, 9]
    tokenizer, start = load_tokenizer(vocabulary), 0
    for row in found:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert row["start"] == start and np.frombuffer(row["tokens"], "<u4").tolist() == ids
        start += len(ids)


def test_no_documents(spark, vocabulary, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "files"), vocabulary)
    assert token_files.read_token_files(spark, str(tmp_path / "files")).isEmpty()
