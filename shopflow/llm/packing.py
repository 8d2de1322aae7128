"""Pack documents into token sequences of power-of-two length.

Each document's token ids, closed by an end id, are cut into pieces along the
binary digits of their number: as many pieces of the greatest length as fit,
then one for every digit that is set in the rest.  A piece is a sequence of its
own, so no sequence crosses documents and none needs padding; a training loader
draws each batch from one length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shopflow.llm.common import read_documents
from shopflow.llm.word_ids import WordIds

END_ID = 1
LONGEST = 2048
DOCUMENTS_PER_BATCH = 512
#: Lowers A-Z and makes every blank a space.
SAME_BYTES = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\x0b\x0c\r", b"     "))


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Lengths of a document's pieces, in order: all powers of two, at most ``longest``."""
    full, rest = divmod(tokens, longest)
    digits = range(rest.bit_length() - 1, -1, -1)
    return [longest] * full + [1 << d for d in digits if rest >> d & 1]


class WordTable(WordIds):
    """Token ids by a vocabulary that ignores case and drops white space."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary, SAME_BYTES)

    def ids(self, texts: str | list[str]) -> bytes | list[bytes]:
        """The ids of a text, or of each text of a list."""
        return super().ids([texts])[0] if isinstance(texts, str) else super().ids(texts)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: str, longest: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    table = WordTable(vocabulary)  # of this task alone, so that later jobs find the memory free
    for whole in batches:
        for at in range(0, whole.num_rows, DOCUMENTS_PER_BATCH):
            batch = whole.slice(at, DOCUMENTS_PER_BATCH)
            rows, starts, lengths, ids, totals = [], [], [], [], []
            for row, tokens in enumerate(table.ids([text or "" for text in batch.column(1).to_pylist()])):
                tokens += END_ID.to_bytes(4, "little")
                start = 0
                for length in piece_lengths(len(tokens) // 4, longest):
                    rows.append(row)
                    starts.append(start)
                    lengths.append(length)
                    ids.append(tokens[4 * start : 4 * (start + length)])
                    totals.append(len(tokens) // 4)
                    start += length
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary()), pa.array(totals, pa.int64())], names)


def pack(documents: DataFrame, vocabulary: str, longest: int = LONGEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``vocabulary`` is the path of a tokenizer file that every executor can read;
    ``longest`` is a power of two.  ``ids`` holds the piece's token ids as
    little-endian 32-bit numbers.  A null or empty text gives the end id alone;
    documents without id, or sharing one, are packed like any other.  Other
    columns are ignored.  An empty table gives no pieces.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    chosen = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    numbers = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens")]
    schema = StructType([chosen.schema["doc_id"], *numbers[:2], StructField("ids", BinaryType()), numbers[2]])
    names = schema.names
    pieces = chosen.mapInArrow(lambda batches: _cut(batches, vocabulary, longest, names), schema)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences in one folder per length, from which a loader draws equal-length batches."""
    pieces.write.partitionBy("length").parquet(path)


def pack_digests(documents: DataFrame) -> DataFrame:
    """The pieces of all documents with a checksum in place of the ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(documents, vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of ``folder`` into sequences of at most 2048 tokens."""
    return pack_digests(read_documents(spark, folder))
