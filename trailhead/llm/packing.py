"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.numbering import numbered
from trailhead.llm.packing_plan import packing_plan
from trailhead.llm.shared_files import table, written
from trailhead.llm.word_hashes import LOWER, SPACE, Words, byte_hashes, hashed_words

SEQUENCE_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
#: Follows the tokens of each document.
END_ID = 0


#: Most words whose ids a task remembers.
KNOWN_WORDS = 1 << 20

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
#: Digits, punctuation and control characters.
ASCII_SIGN = ~(ASCII_LETTER | SPACE) & (np.arange(256) < 128)
#: Signs that never share a token with a letter after them; an apostrophe does, as in "it's".
PARTING_SIGN = ASCII_SIGN & (np.arange(256) != ord("'"))


def word_parts(words: Words) -> Words:
    """``words`` in small letters, cut where ASCII letters and signs meet: fewer distinct strings, same ids.

    A capital before a byte beyond ASCII stays, since an accent may follow that joins only one of
    the two cases. Blocks that may hold a special token stay as they are.
    """
    data = words.data
    if b"<|" in data.tobytes():
        return words
    data = np.where(np.append(data[1:], np.uint8(0)) < 128, LOWER[data], data)
    before, after = data[:-1], data[1:]
    cuts = 1 + np.flatnonzero(ASCII_LETTER[before] & ASCII_SIGN[after] | PARTING_SIGN[before] & ASCII_LETTER[after])
    # Two texts may meet without white space; that edge is there already.
    cuts = np.setdiff1d(cuts, words.starts, assume_unique=True)
    first = words.first + np.searchsorted(cuts, np.append(words.starts, len(data))[words.first])
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    return Words(words.first_text, first, byte_hashes(data, starts, ends), starts, ends, data)


class WordTokens:
    """Token ids of texts, from those of their distinct words.

    The vocabulary must ignore case and white space and part letters from other characters.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.edges = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, hashes: list[int], texts: list[str]) -> None:
        """Remembers the ids of new words."""
        # Small ASCII letters pass normalisation and splitting unchanged.
        plain = [text.isascii() and text.isalpha() and text.islower() for text in texts]
        others = [text for text, simple in zip(texts, plain, strict=True) if not simple]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        flat, sizes = [], []
        for text, simple in zip(texts, plain, strict=True):
            ids = [token.id for token in self.model.tokenize(text)] if simple else next(encoded).ids
            flat.extend(ids)
            sizes.append(len(ids))
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes)), strict=True))
        self.ids = np.concatenate([self.ids, np.array(flat, np.uint32)])
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(sizes, dtype=np.int64)])

    def texts(self, batch: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text, without the end id."""
        for words in map(word_parts, hashed_words(batch)):
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            distinct, where, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            keys = distinct.tolist()
            fresh = [i for i, key in enumerate(keys) if key not in self.known]
            data, at = words.data.tobytes(), where[fresh]
            texts = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
            self.learn([keys[i] for i in fresh], texts)
            rows = np.fromiter((self.known[key] for key in keys), np.int64, len(keys))[inverse]
            sizes = self.edges[rows + 1] - self.edges[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            tokens = self.ids[np.arange(ends[-1]) + np.repeat(self.edges[rows] - ends[:-1], sizes)]
            yield from np.split(tokens, ends[words.first[1:-1]])


def token_pieces(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of every text (id, text): ``id, piece, start, length, ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(vocabulary)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(tokens.texts(batch["text"])):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), sequence_tokens)):
                    part = ids[start : start + sequence_tokens]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part.tobytes()))
            yield pa.record_batch(
                {
                    "id": batch["id"].take(pa.array(rows, pa.int64())),
                    "piece": pa.array(pieces, pa.int32()),
                    "start": pa.array(starts, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
            )

    return docs.mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Places all of ``docs`` in sequences of at most ``sequence_tokens`` tokens.

    Returns a row per piece: ``id_col, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents longer than a sequence are cut. Each ends with the end id, so an empty or null text
    is one token long. Repeated rows and null ids are packed like any other; other columns are
    ignored; an empty table gives no rows. ``vocabulary`` is the tokenizer's file, which every
    executor can read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = written(token_pieces(texts, vocabulary, sequence_tokens), "token-pieces")
    # One number for each length, at most a sequence's tokens.
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.createDataFrame(
        [tuple(slot) for slot in packing_plan(counts, sequence_tokens)],
        "slot_length long, first_rank long, last_rank long, sequence long, offset long",
    )
    ranked = numbered(pieces, ["length"], ["id", "piece", "ids_crc32"], "rank")
    inside = (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    return ranked.join(F.broadcast(slots), inside).select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), default_vocabulary())
