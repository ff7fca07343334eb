"""SentencePiece encoding and decoding through a table of distinct words.

The library turns spaces into the marker U+2581. In a model without pieces that continue
past a word into the next marker, merges never cross from one word to the next, so a text's
ids are those of its marked words in order. Each distinct marked word is therefore
encoded and decoded once per task, and a text's ids are joined from that table by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import slices

MARKER = "▁"
#: The table starts anew once its words hold this many characters, so that it stays small.
TABLE_CHARS = 8_000_000
_MARKED_WORD = re.compile(" +[^ ]*")


class _WordTable:
    """Marked words with their ids and decoded texts, by position in the table."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(k) for k in range(len(self.model)))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("this model has pieces that span several words")
        self.reset()

    def reset(self) -> None:
        self.position: dict[str, int] = {}
        self.ids, self.ends, self.texts, self.chars = array("i"), array("q", [0]), [], 0

    def add(self, words: list[str]) -> None:
        # the library puts one marker before whatever it encodes, and takes it off again
        encoded = self.model.encode([word[1:] for word in words], num_threads=1)
        encoded = [ids or [self.model.piece_to_id(MARKER)] for ids in encoded]
        self.position.update(zip(words, count(len(self.texts))))
        self.texts.extend(" " + text for text in self.model.decode(encoded, num_threads=1))
        self.ends.extend(islice(accumulate(map(len, encoded), initial=self.ends[-1]), 1, None))
        self.ids.extend(chain.from_iterable(encoded))
        self.chars += sum(map(len, words))

    def encode(self, texts: list[str | None]) -> tuple[pa.Array, list[str]]:
        """Ids of each text with the end id, and each text as decoded from them."""
        if self.chars > TABLE_CHARS:
            self.reset()
        marked = [_MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        if new := list(set().union(*marked) - self.position.keys()):
            self.add(new)
        words, counts, decoded = [], [], []
        for own in marked:
            positions = list(map(self.position.__getitem__, own))
            words.extend(positions)
            counts.append(len(positions))
            decoded.append("".join(map(self.texts.__getitem__, positions))[1:])
        word, ends = np.array(words, dtype=np.int64), np.array(self.ends)
        start, size = ends[word], ends[word + 1] - ends[word]
        done = np.concatenate(([0], np.cumsum(size)))
        flat = np.array(self.ids)[np.repeat(start - done[:-1], size) + np.arange(done[-1])] if len(word) else np.zeros(0, np.int32)
        text_ends = done[np.cumsum(counts)]
        flat = np.insert(flat, text_ends, self.model.eos_id()).astype(np.int32)
        offsets = np.concatenate(([0], text_ends + np.arange(1, len(texts) + 1))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), decoded


def encode_and_decode(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of each row's whole text.

    ``ids`` ends with the model's end id; ``decoded`` is what the model makes of ``ids``.
    ``model_file`` must exist on every executor; by default it is ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names there. Null and empty texts give the end id
    alone. Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _WordTable(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, decoded = table.encode(rows["text"].to_pylist())
                yield pa.record_batch([rows["doc_id"], ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    encoded = encode_and_decode(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
