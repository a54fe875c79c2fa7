"""Token ids must read back exactly as the tokenizer gives them for whole texts."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from recordshift.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_hold_the_ids_of_every_text(spark, tmp_path):
    pick = random.Random(1)
    blanks = "".join(pick.choice(["word", "Ä", "中文", "1", "'s", "!", " ", "  ", "\n", "\t ", " \n", "\x1c", "　", "<|endoftext|>"]) for _ in range(3000))
    texts = {5: "two  words ", 3: None, 4: "", 9: blanks, 7: "a b " * 400_000, 8: "\n \n x", -2: " lead", 11: "same", 12: "same"}
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, start string")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected, before = [], 0
    for doc_id in sorted(texts):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((doc_id, before, len(ids), zlib.crc32(ids.tobytes())))
        before += len(ids)
    token_files.write_token_files(docs, str(tmp_path / "ids"), TOKENIZER, file_bytes=500_000)
    assert sorted(map(tuple, token_files.read_token_files(spark, str(tmp_path / "ids")).collect())) == expected


def test_a_known_word_is_not_encoded_again_before_a_mark(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as source:
        encoder = token_files.TextEncoder(source.read())
    encoder.encode(["a lamp"])
    asked, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
    text = "a lamp, lamp. lamp! lamp"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert asked == ["a"]


def test_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_a_file_can_be_read_from_any_position():
    class Source(io.BytesIO):
        def size(self) -> int:
            return len(self.getbuffer())

    ids = np.random.default_rng(2).integers(0, 1 << 32, 200_000, dtype=np.uint32)
    sink = io.BytesIO()
    writer = token_files.TokenFileWriter(sink)
    for number, part in enumerate(np.split(ids, [0, 10, 150_000])):
        writer.start_document(number)
        writer.add(part.tobytes())
    writer.close()
    file = token_files.TokenFile(Source(sink.getvalue()))
    assert [column.tolist() for column in file.documents()] == [[0, 1, 2, 3], [0, 10, 149_990, 50_000]]
    for start, stop in [(0, 200_000), (65_535, 65_537), (199_999, 200_000), (7, 7)]:
        assert np.array_equal(np.concatenate([np.empty(0, np.uint32), *file.ids(start, stop)]), ids[start:stop])
