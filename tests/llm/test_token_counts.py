"""Token counts against the tokenizers library, with chunks small enough to cut every text."""

import random

import pytest

from quarry.llm import token_counts
from quarry.llm.bpe import read_vocabulary

PARTS = ["the", " ", "  ", "\n\n", "é", "漢字", "'re", "'", "12", "aaaa", "==", "<|endoftext|>", "<|", "\x1c", "ing", " word", "😀"]


def made_up_texts():
    random.seed(5)
    texts = ["".join(random.choices(PARTS, k=random.randint(0, 200))) for _ in range(150)]
    # Long runs share no border, so they need wider chunks.
    return [None, "", " ", "x", "x" + "a" * 3000, " " * 1500 + "b", "word " * 2000, *texts, texts[0], texts[0]]


@pytest.mark.parametrize("chunk, overlap", [(64, 40), (200, 60), (token_counts.CHUNK, token_counts.OVERLAP)])
def test_counts_equal_the_library(spark, chunk, overlap):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    counted = token_counts.count_tokens(rows, read_vocabulary(), chunk, overlap).select("doc_id", "n_tokens").collect()
    library = token_counts.tokenizer(read_vocabulary())
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert len(counted) == len(texts) and dict(map(tuple, counted)) == expected


def test_an_empty_table_gives_no_rows(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary()).count() == 0


def test_chunks_join_at_true_borders_only():
    """Joins all chunks of many texts without Spark."""
    own = token_counts.tokenizer(read_vocabulary())
    random.seed(6)
    joined = 0
    for _ in range(3000):
        text = "".join(random.choices(PARTS, k=60))
        parts = [token_counts.landmarks(own, part, 50, 30) for part in token_counts.cut(text, 50, 30)]
        total = sum(part["tokens"] for part in parts)
        for left, right in zip(parts, parts[1:]):
            tail = {m["mark"]: m["count"] for m in left["tail"]}
            at = next((m for m in right["head"] if m["mark"] in tail), None)
            if at is None:
                break
            total -= at["count"] + tail[at["mark"]]
        else:
            joined += 1
            assert total == len(own.encode(text, add_special_tokens=False).ids), text
    assert joined > 1000
