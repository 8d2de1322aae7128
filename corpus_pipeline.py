"""Turn raw documents into packed training sequences.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the input tables.  All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import line_dedup, mixing, ngram_join, packing, toxicity
from shopflow.llm.common import read_documents, stored
from shopflow.sources.tables import read_table

#: How often the mixture may repeat a document of a source below its weight.
MIXTURE_EPOCHS = 4


#: What the stages read of a document.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def guarded(docs: DataFrame) -> DataFrame:
    """The documents with numbered names for columns that no stage reads, as a stage may add columns of the same names."""
    return docs.toDF(*(name if name in READ else f"other {at}" for at, name in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier learned from the labels scores below one half."""
    classifier = toxicity.learn_from_labels(docs, read_table(spark, sf_dir, "labels"))
    own = guarded(docs)
    return toxicity.score_texts(own, classifier, keep=own.columns).where("score < 0.5").drop("score").toDF(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur in five documents or more from all but the newest."""
    own = guarded(docs)
    others = [name for name in own.columns if name not in ("doc_id", "text", "n_chars")]
    cleaned = line_dedup.drop_common_lines(own, keep=others).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each family of near-duplicates."""
    families = ngram_join.near_duplicates(docs)
    return docs.join(families.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat the documents of sources below their weight in the mixture; every document stays at least once."""
    # Ids may be missing or repeated, so rows are matched by a number of their own.
    numbered = stored(guarded(docs).withColumn("row", F.monotonically_increasing_id()), "mix-rows")
    drawn = mixing.mix(numbered, mixing.corpus_levels(), budget_share=None, epochs=MIXTURE_EPOCHS, seed=17, keep=["row"])
    return numbered.join(drawn.select("row"), "row").drop("row").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token ids of all documents into sequences of power-of-two length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
