"""Runs of repeated words against all stretches and periods, on texts made up for these tests."""

import random

import pytest

from shopflow.llm import word_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start >= max(6, 4 * period):
                    found.setdefault((start, at - start), period)  # the smallest period comes first
                start = at - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def longest_lyndon(words, at):
    """The longest word from ``at`` on that is smaller than all of its own endings."""
    return max(end - at for end in range(at + 1, len(words) + 1) if all(words[at:end] < words[cut:end] for cut in range(at + 1, end)))


def some_words(seed):
    draw, words = random.Random(seed), []
    while len(words) < 40:
        words += [draw.choice("abcd"[: 1 + seed % 4]) for _ in range(draw.randrange(1, 6))] * draw.choice([1, 1, 2, 4, 7])
    return words


def test_lyndon_words():
    for seed in range(60):
        words = [ord(word) for word in some_words(seed)]
        assert word_runs.lyndon_lengths(words) == [longest_lyndon(words, at) for at in range(len(words))]
    assert word_runs.lyndon_lengths([]) == []


def test_runs_match_all_stretches():
    for seed in range(400):
        words = [word.encode() for word in some_words(seed)]
        assert word_runs.word_runs(words) == all_runs(words)


@pytest.fixture(scope="module")
def texts():
    found = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "é x É " * 5, "x\x0by\x0cx y x\ty x\ny", "so on " * 30_000, "tail " + " ".join(map(str, range(500)))]
    return found + [" \n"[seed % 2].join(some_words(seed)) for seed in range(30)]


def test_documents_keep_the_first_period(spark, texts):
    rows = [(None if i == 3 else i // 2, text, "other") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = sorted((row["doc_id"] or -1, row["n_words"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in word_runs.find_runs(table).collect())
    wanted = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = [(0, 60_000, 2)] if len(words) == 60_000 else all_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        wanted.append((doc_id or -1, len(words), runs, b" ".join(word for at, word in enumerate(words) if at not in gone).decode()))
    assert found == sorted(wanted)
    assert word_runs.find_runs(table.where("false")).count() == 0
