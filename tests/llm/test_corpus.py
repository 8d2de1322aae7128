"""The corpus operators against brute force, on small texts made up for these tests."""

import collections
import hashlib
import math
import os
import random
import zlib

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import exact_dedup, language_model, line_dedup, mixing, ngram_join, packing, quality, substring_dedup, toxicity, urls
from shopflow.llm.word_ids import WordIds

WORDS = [a + b for a in ("an", "ber", "co", "du", "el", "fi", "go", "hu", "ik", "jo") for b in ("ra", "sel", "tim", "ù", "vo", "wex", "Yn")]


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + ("\n" if i % 12 == 11 else " ") for i in range(words))


@pytest.fixture(scope="module")
def rows():
    passage, line = prose(900, 20).replace("\n", " "), "a line that many of the documents here have in common"
    texts = [None, "", " \n\t ", "one", *(prose(i) for i in range(12))]
    texts += [texts[5], texts[5], prose(6) + passage, passage + prose(7), prose(8) + " one more word", prose(3000, 9000)]
    texts += [prose(50 + i) + line.upper() * (i % 2) + line * (1 - i % 2) + "\n" + prose(70 + i, 5) for i in range(6)]
    return [(i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"key": F.lit("x"), "start": F.lit(1), "words": F.lit(None).cast("int")}).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = packing.pack(docs, vocabulary, longest=64).collect()
    assert len({piece["sequence_id"] for piece in pieces}) == len(pieces)
    for doc_id, text in rows:
        own = sorted((piece for piece in pieces if piece["doc_id"] == doc_id), key=lambda piece: piece["start"])
        ids = np.frombuffer(b"".join(piece["ids"] for piece in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(piece["length"] & (piece["length"] - 1) == 0 and piece["length"] <= 64 for piece in own)
    assert packing.pack(empty, vocabulary).count() == 0


@pytest.mark.parametrize("text", ["It's “odd”, isn't it?! A.B., x,, é, 3.5", "<|ENDOFTEXT|> <|endoftext|>.", "Ａ a\u0301, \x1c\x85 b"])
def test_words_have_the_ids_of_the_whole_text(text):
    table = packing.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert np.frombuffer(table.ids(text), "<u4").tolist() == table.tokenizer.encode(text, add_special_tokens=False).ids


def test_signs_after_a_word_do_not_make_it_a_new_one(monkeypatch):
    table = packing.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, given = table.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(table, "tokenizer", Watched())
    text = "A word,&&& word$$$ Word!!\nword..."
    assert np.frombuffer(table.ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum("word" in each for each in given) == 1


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
@pytest.mark.parametrize("text, calls", [(" many unlike words, élan été übermorgen слово", 2), (" words \u0958\u0932 İstanbul ab\u0301c ª end", None)])
def test_words_of_letters_are_tokenized_together(name, text, calls, monkeypatch):
    table = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"))
    tokenizer, given = table.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    monkeypatch.setattr(table, "tokenizer", Watched())
    assert np.frombuffer(table.ids([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert calls is None or len(given) == calls


def check_passages(rows, found):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc_id) < doc_id:
                gone[at : at + 50] = True
        assert found[doc_id]["n_bytes"] == len(data)
        assert found[doc_id]["kept"] == np.frombuffer(data, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("crowd", [1, substring_dedup.CROWD])
def test_passages_are_removed_byte_by_byte(docs, rows, empty, crowd):
    check_passages(rows, by_id(substring_dedup.remove_repeats(docs, shard_bytes=4000, crowd=crowd)))
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_a_passage_of_many_documents_never_meets_in_one_group(spark, monkeypatch):
    compare, crowd = substring_dedup._covered, substring_dedup.CROWD

    def within_bound(shard):
        assert shard["anchor"].value_counts().max() <= crowd
        return compare(shard)

    monkeypatch.setattr(substring_dedup, "_covered", within_bound)
    passage = prose(901, 25)
    texts = [(i, prose(10_000 + i, 9) + passage + prose(20_000 + i, 9)) for i in range(crowd + 100)]
    found = by_id(substring_dedup.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")))
    check_passages(texts, found)


def test_suffixes_sort_like_bytes():
    rows = np.random.default_rng(1).integers(0, 2, (300, 12), np.uint8)
    groups = np.sort(np.random.default_rng(2).integers(0, 5, 300))
    order, common = substring_dedup.agreements(rows, groups)
    strings = [(group, row.tobytes()) for group, row in zip(groups, rows)]
    assert [strings[i] for i in order] == sorted(strings)
    assert common[0] == -1 and common.max() == 12


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    family = [(100 + i, " ".join([*(f"w{n}" for n in range(60)), *(f"v{i}x{n}" for n in range(4))])) for i in range(9)]
    everything = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(family, "doc_id long, text string"))
    sets = {}
    for doc_id, text in [*rows, *family]:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and (sets[a] or sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {doc_id: new if of == old else of for doc_id, of in root.items()}
    for block in (3, 2000):  # the small blocks split the family
        found = by_id(ngram_join.near_duplicates(everything, block_documents=block))
        assert {doc_id: row["component_id"] for doc_id, row in found.items()} == root
        assert all(row["n_shingles"] == len(sets[doc_id]) for doc_id, row in found.items())
    assert ngram_join.near_duplicates(empty).count() == 0


def test_common_lines_stay_in_the_newest_document(docs, rows, empty):
    holders, blanks = collections.defaultdict(set), " \t\n\x0b\x0c\r"
    key = lambda line: line.strip(blanks).encode().lower() if len(line.strip(blanks)) >= 40 else None
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    found = by_id(line_dedup.drop_common_lines(docs, shard_lines=1, probing_lines=2, keep=["key"]))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) is None or len(holders[key(line)]) < 5 or doc_id == max(holders[key(line)])]
        row = found[doc_id]
        assert (row["text"], row["n_lines"], row["n_dropped"], row["key"]) == ("\n".join(kept), len(lines), len(lines) - len(kept), "x")
    assert sum(row["n_dropped"] for row in found.values()) == 5
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    low, high = np.random.default_rng(3).integers(0, 1 << 63, (2, 5000), np.uint64)
    low[:50] = low[0]
    assert sorted(line_dedup.PerfectHash(low, high).places(low, high)) == list(range(5000))


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_copies_compare_bytes(docs, rows, empty, colliding):
    key = F.length("text").cast("long") if colliding else None
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = by_id(exact_dedup.exact_copies(docs, capacity=4, key=key))
    for doc_id, text in rows:
        same, row = groups[text or ""], found[doc_id]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), doc_id == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert exact_dedup.exact_copies(empty).count() == 0


def test_quality_counts_and_verdicts(docs, rows, empty):
    spam = [(200, "Buy*** now$$$ " * 3 + prose(1).replace(" ", "### ")), (201, prose(2, 10) * 6), (202, prose(3).upper())]
    found = by_id(quality.judge(docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(spam, "doc_id long, text string"))))
    for doc_id, text in [*rows, *spam]:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = collections.Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        assert (found[doc_id]["n_words"], found[doc_id]["n_repeat_words"]) == (len(words), len(repeated))
        assert found[doc_id]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert found[4]["kept"] and [found[i]["reason"] for i in (200, 201, 202)] == ["symbols", "base", "capitals"]
    assert quality.judge(empty).count() == 0


def test_toxicity_learns_held_out_rows(spark, empty):
    draw = random.Random(5)
    made_up = [(i, prose(i, 40) + draw.choice([" you idiot ", " utter scum "]) * (i % 3 == 0) + prose(i + 999, 30), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(made_up, "doc_id long, text string, toxic int")
    classifier = toxicity.learn_from_labels(table, table)
    held_out = [row for row in made_up if zlib.crc32(str(row[0]).encode()) % 5 == 0]
    scores = classifier.score([text.encode() for _, text, _ in held_out])
    assert np.mean((scores >= 0.5) == [toxic for *_, toxic in held_out]) > 0.97
    alone = [classifier.score([text.encode()])[0] for _, text, _ in held_out]
    assert np.allclose(scores, alone) and 0 < classifier.score([b""])[0] < 0.5
    assert toxicity.score_texts(empty, toxicity.train(table.where("toxic = 0"))).count() == 0


def test_language_model_scores(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 20)
    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 != 0))
    counts = collections.Counter(word for doc_id, text in rows if doc_id % 5 for word in language_model.words_of(text))
    total = sum(counts.values())
    for doc_id, text in rows:
        words, row = language_model.words_of(text), found[doc_id]
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_forward_recursion_sums_all_paths():
    draw = np.random.default_rng(4)
    model = language_model.MarkovModel(*(part.astype(np.float32) for part in (draw.dirichlet([1] * 3), draw.dirichlet([1] * 3, 3), draw.dirichlet([1] * 6, 3).T)))
    texts = [np.array([0, 5, 2, 2]), np.array([1, 3]), np.array([4])]
    for text, score in zip(texts, model.log10(language_model.Steps(texts), 3)):
        total = 0.0
        for path in np.ndindex(*[3] * len(text)):
            total += model.initial[path[0]] * model.emits[text[0], path[0]] * math.prod(model.moves[a, b] * model.emits[s, b] for a, b, s in zip(path, path[1:], text[1:]))
        assert score == pytest.approx(math.log10(total), abs=1e-5)


def test_budget_goes_to_siblings_first(spark, empty):
    leaves = [("a", "x", 100), ("a", "y", 10), ("b", "x", 1000), ("b", "y", 1000)]
    made_up = [(n * 5000 + i, domain, lang, 1) for n, (domain, lang, tokens) in enumerate(leaves) for i in range(tokens)]
    table = spark.createDataFrame(made_up, "doc_id long, domain string, lang string, size int")
    levels = [mixing.Level("domain", F.col("domain")), mixing.Level("lang", F.col("lang"), {"x": 3})]
    drawn = mixing.mix(table, levels, budget_share=160 / 2110, epochs=1, tokens=F.col("size"))
    counts = {(row["domain"], row["lang"]): row["count"] for row in drawn.groupBy("domain", "lang").count().collect()}
    assert counts == {("a", "x"): 70, ("a", "y"): 10, ("b", "x"): 60, ("b", "y"): 20}
    twice = mixing.mix(table.where("domain = 'a'"), levels[1:], budget_share=2.0, epochs=2, tokens=F.col("size"))
    assert twice.count() == 220 and mixing.mix(empty, [mixing.Level("key", F.col("key"))]).count() == 0


def test_mixture_repeats_small_sources_and_keeps_all_documents(spark):
    # Made-up documents of ten words each; two have no id.
    sizes = {("en", "site1"): 300, ("de", "site2"): 50, ("fr", "site3"): 10}
    made_up = [(lang, source, "word " * 10) for (lang, source), count in sizes.items() for _ in range(count)]
    made_up = [(i if i > 1 else None, *row, str(i)) for i, row in enumerate(made_up)]
    table = spark.createDataFrame(made_up, "doc_id long, lang string, source string, text string, name string")
    mixed = corpus_pipeline.mix_sources(spark, table, "")
    assert mixed.columns == table.columns and mixed.select("name").distinct().count() == 360
    # English has twice the weight of each other language; French has too little for its share.
    assert {row["lang"]: row["count"] for row in mixed.groupBy("lang").count().collect()} == {"en": 300, "de": 150, "fr": 40}


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    line = "one line of some length that many documents share"
    texts = [prose(i) + "\n" + line * (i < 8) + "\n you idiot" * (i % 4 == 3) for i in range(40)]
    made_up = [(i, text, "en", "site1", len(text or ""), f"row {i}", f"score {i}", f"lines {i}", i) for i, text in enumerate([*texts, texts[0], None, ""])]
    names = ["doc_id", "text", "lang", "source", "n_chars", "row", "score", "n_lines", "component_id"]
    table = spark.createDataFrame(made_up, names)
    spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, str(tmp_path))
        assert result.columns == names
        rows = result.collect()
        assert all((row["row"], row["score"], row["n_lines"], row["component_id"]) == made_up[row["doc_id"]][5:] for row in rows)
        kept[name] = {row["doc_id"]: row["text"] for row in rows}
    assert set(kept["toxicity"]) == {i for i in range(43) if i >= 40 or i % 4 != 3}
    assert [i for i in range(41) if line in kept["line dedup"][i]] == [40] and len(kept["line dedup"]) == 43
    assert set(range(43)) - set(kept["near duplicates"]) == {40}
    assert set(kept["mixing"]) == set(range(43))


def test_url_rules_and_parts(spark):
    made_up = [(i, f"http://a{i}.Example.{top}/{lang}/{i}?p=1") for i, (top, lang) in enumerate([("org", "es"), ("org", "fr"), ("com", "de"), ("com", "fr"), ("net", "de")] * 12)]
    made_up += [(900, None), (901, "no address"), (902, "x://ORG"), (903, "x://notexample.org/es/")]
    found = {row["page_id"]: row for row in urls.judge_urls(spark.createDataFrame(made_up, "page_id long, url string"), urls.RULES).collect()}
    assert [found[i]["rule"] for i in range(5)] == ["example.org/es/", "org/", "com/de/", "com/fr/", None]
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("a0.example.org", "/es/0", "block")
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in (900, 901, 902, 903)] == [("", "", None), ("", "", None), ("org", "", None), ("notexample.org", "/es/", "org/")]
    assert {row["verdict"] for row in found.values()} <= {"allow", "block"}
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), urls.RULES).count() == 0
