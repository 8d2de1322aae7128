"""Filled sequences: exact round trips and few sequences, on texts made up for these tests."""

import collections
import os
import random

import numpy as np
import pytest

from shopflow.llm import exact_fill


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


SPACES = ["", " ", "  ", "   ", "\n", "\n\n", " \n  ", "\t", "\u3000", "\u3000  ", "\x1c", "\x85", "\xa0 ", "\u2009  ", "\u200b", "\x0b "]
PARTS = ["a", "It's", "\u00e9", "\u65e5\u672c", "!?", "12", "'re", "\x1c", "<|endoftext|>", "\u180e", "word", "Word."]


def odd_texts():
    draw = random.Random(3)
    texts = ["".join(draw.choice(PARTS[: 8 + seed % 5]) + draw.choice(SPACES) for _ in range(seed % 30)) for seed in range(400)]
    return [None, "", " ", "   ", "x" * 3000, *texts, "many words " * 900]


def test_words_have_the_ids_of_the_whole_text(vocabulary):
    table = exact_fill.WordIds(vocabulary)
    texts = [text or "" for text in odd_texts()]
    whole = [found.ids for found in table.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in table.ids(texts)] == whole


def test_signs_after_a_word_do_not_make_it_a_new_one(vocabulary, monkeypatch):
    table = exact_fill.WordIds(vocabulary)
    tokenizer, given = table.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(table, "tokenizer", Watched())
    text = "A word, word. word!? word"
    assert np.frombuffer(table.ids([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum("word" in each for each in given) == 1


def test_filling_is_an_exact_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = odd_texts()
    rows = [(i, text, "other") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = exact_fill.place(exact_fill.cut_documents(table, vocabulary, longest=64), longest=64, group_pieces=150).collect()
    sequences, documents = collections.defaultdict(list), collections.defaultdict(list)
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"]
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        documents[piece["doc_id"]].append((piece["piece"], piece["start"], np.frombuffer(piece["ids"], "<u4").tolist()))
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, text in enumerate(texts):
        found = sorted(documents[doc_id])
        assert sum((ids for *_, ids in found), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [number for number, *_ in found] == list(range(len(found))) and all(len(ids) == 64 for *_, ids in found[1:])
        assert [start for _, start, _ in found] == [sum(len(ids) for *_, ids in found[:i]) for i in range(len(found))]
    for places in sequences.values():
        ends = [sum(place) for place in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert exact_fill.place(exact_fill.cut_documents(table.where("false"), vocabulary)).count() == 0


@pytest.mark.parametrize("seed", range(12))
def test_few_sequences_are_left_open(seed):
    draw = np.random.default_rng(seed)
    longest = 256
    lengths = np.clip(draw.lognormal(3 + seed % 3, 1, 4000).astype(int), 1, longest) if seed % 4 else draw.integers(1, 257, 300)
    counts = np.bincount(lengths, minlength=longest + 1)
    found = exact_fill.fill(counts)
    used = np.zeros_like(counts)
    for each, times in found:
        assert sum(each) <= longest and times > 0
        np.add.at(used, list(each), times)
    assert (used == counts).all()
    spaces = []  # best fit of all pieces, one by one
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [space for space in spaces if space >= length]
        if fitting:
            spaces.remove(min(fitting))
        spaces.append(min(fitting, default=longest) - length)
    least = max(-(-int(lengths.sum()) // longest), int((lengths > longest // 2).sum()))
    assert least <= sum(times for _, times in found) <= len(spaces)
