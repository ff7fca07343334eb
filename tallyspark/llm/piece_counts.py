"""Greedy word-piece counts in linear time, without building the pieces.

A word, with the space before it, is cut into the longest vocabulary pieces from left to
right. The vocabulary is a trie. Where a word leaves the trie, the node's failure link says
where its unmatched rest stands, and a stored count says how many pieces the step has
finished, so every byte of a word is read once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.hashing import slices

#: The table of counted words starts anew at this many bytes of words.
TABLE_BYTES = 16_000_000


class PieceCounter(dict):
    """Word -> number of pieces; unknown words are counted when first met.

    A word with a byte that no piece covers counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.size = 0
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.next[node].setdefault(byte, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            ends.add(node)
        ends.discard(0)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    rest, popped = self.fail[parent], self.popped[parent]
                    while rest >= 0 and byte not in self.next[rest]:
                        popped += self.popped[rest]
                        rest = self.fail[rest]
                    if rest >= 0:
                        self.fail[node], self.popped[node] = self.next[rest][byte], popped
            level = below

    def count(self, word: bytes) -> int:
        node = pieces = 0
        for byte in word:
            while byte not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][byte]
        while node > 0:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces if node == 0 else 1

    def __missing__(self, word: bytes) -> int:
        if self.size > TABLE_BYTES:
            self.clear()
            self.size = 0
        self.size += len(word)
        self[word] = pieces = self.count(b" " + word)
        return pieces


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(read_pieces(path))


def count_pieces(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` of each row's whole text.

    ``vocabulary`` is a rank file that exists on every executor; by default it is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names there. Words are runs
    without white space. Null and empty texts have no words and no pieces. Repeated rows
    and null ids are kept as they are; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = _counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).__getitem__
        for batch in batches:
            for rows in slices(batch, "text"):
                words = [(text or "").encode().split() for text in rows["text"].to_pylist()]
                yield pa.record_batch(
                    [rows["doc_id"], pa.array([len(w) for w in words], pa.int64()),
                     pa.array([sum(map(pieces_of, w)) for w in words], pa.int64())],
                    ["doc_id", "n_words", "n_pieces"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, f"doc_id {kind}, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and piece counts of every document."""
    return count_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
