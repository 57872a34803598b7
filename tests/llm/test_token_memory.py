"""The encoder of token files keeps no memory that only loading it took, and little for the words it knows."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from paysight.llm import jobs, token_files


def test_loading_the_encoder_gives_freed_memory_back(monkeypatch):
    given = []
    monkeypatch.setattr(token_files, "give_back_memory", lambda: given.append(True))
    token_files.word_ids.cache_clear()
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        token_files.word_ids(file.read())
    assert given


def test_known_words_take_little_memory():
    with open(jobs.tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordIds(file.read())
    texts = pa.array([" ".join(f"w{i}x" for i in range(at, at + 1000)) for at in range(0, 50_000, 1000)])
    tracemalloc.start()
    try:
        first = [x.tolist() for x in encoder.of(texts[:30])], encoder.of(texts)[0].tobytes()
        again = [x.tolist() for x in encoder.of(texts[:30])], encoder.of(texts)[0].tobytes()
        assert first == again and first[1] == b"".join(encoder.encode(texts.to_pylist()))
        del first, again
        assert tracemalloc.get_traced_memory()[0] < 100 * 50_000
    finally:
        tracemalloc.stop()
    assert [x.tolist() for x in encoder.of(pa.array(["", " "]))] == [[], [0, 0, 0]]
