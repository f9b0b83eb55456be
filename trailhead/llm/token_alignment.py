"""Aligning the tokens that two tokenizers give the same text.

Both tokenizations cut the text's bytes. Where both end a token at one place, the text falls into
groups, and the two tokens that end there are linked. Counts of linked ids over a whole corpus then
tell which ids stand for each other, for instance to carry embeddings from one vocabulary to the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.shared_files import table, written

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer has a token with a space after another character, so texts can be cut there.
CUT = re.compile(r"(?<=\S)(?= \s*\S)")
#: A space after white space, where a plain split at spaces would not give the same parts.
UNEVEN = re.compile(r" (?<=\s )")
#: Longer parts go to the slower of two equal encoders, which has no limit of length.
LONG_PART = 10_000
#: Most parts whose alignment a task remembers.
KNOWN_PARTS = 1 << 17
#: Texts aligned at once.
SLICE_ROWS = 100


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it can be printed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteTokens:
    """Ids of a byte-level vocabulary; ``content`` has the bytes of each id."""

    def __init__(self, path: str):
        import tiktoken

        self.path, self.whole = path, None
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        special = {token["content"] for token in held["added_tokens"]}
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in held["model"]["vocab"].items() if t not in special}
        self.content = [token for token, _ in sorted(ranks.items(), key=lambda one: one[1])]
        self.encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if len(text) < LONG_PART:
            return self.encoder.encode_ordinary(text)
        if self.whole is None:
            from tokenizers import Tokenizer

            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.whole = Tokenizer.from_file(self.path)
            self.whole.encode_special_tokens = True
        return self.whole.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """Ids of a piece vocabulary, which puts a space before each text; ``content`` has the bytes of each id."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.content = [bytes([int(piece[3:5], 16)]) if byte else piece.replace("▁", " ").encode() for piece, byte in pieces]

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


#: The groups of a text as ``a1,a2|b1;a3|b2,b3``, and for each group the two ids that end it and its numbers of A and B ids, in 32 bits each.
Alignment = tuple[str, bytes]
GROUP_BYTES = 16
NO_TOKENS: Alignment = ("", b"")


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The ends in both ascending lists, and how many entries of each list they close."""
    a_at, b_at = dict(zip(a, count(1))), dict(zip(b, count(1)))
    ends = sorted(a_at.keys() & b_at.keys())
    return ends, [a_at[end] for end in ends], [b_at[end] for end in ends]


def align(a_ids: list[list[int]], b_ids: list[list[int]], a_lengths: np.ndarray, b_lengths: np.ndarray) -> list[Alignment]:
    """Groups of each text's ids, cut where both vocabularies end a token; both must have the bytes of the texts.

    ``a_lengths`` and ``b_lengths`` are the numbers of bytes of all ids. The texts are laid end to end, so that one pass aligns them all.
    """
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
    a_ends = np.cumsum(a_lengths[a])
    ends, to_a, to_b = common_ends(a_ends.tolist(), np.cumsum(b_lengths[b]).tolist())
    a_names, b_names = list(map(str, a.tolist())), list(map(str, b.tolist()))
    groups = [
        f"{a_names[i] if j - i == 1 else ','.join(a_names[i:j])}|{b_names[k] if m - k == 1 else ','.join(b_names[k:m])}"
        for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b)
    ]
    last_a, last_b = np.array(to_a, np.int64), np.array(to_b, np.int64)
    numbers = np.stack([a[last_a - 1], b[last_b - 1], np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)], 1)
    held = numbers.astype(np.int32).tobytes()
    text_ends = a_ends[np.cumsum(list(map(len, a_ids))) - 1]
    stops = np.searchsorted(ends, text_ends, "right").tolist()
    return [(";".join(groups[i:j]), held[i * GROUP_BYTES : j * GROUP_BYTES]) for i, j in zip([0, *stops], stops)]


def parts_of(text: str) -> list[str]:
    """``text`` cut at spaces that begin a token in both vocabularies; these spaces are left out."""
    if text[0] == " " or text[-1] == " " or UNEVEN.search(text):
        return [part[1:] for part in CUT.split(" " + text)]
    return text.split(" ")


class TextAligner:
    """Alignments of texts, put together from those of their distinct parts between spaces."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self.a_lengths, self.b_lengths = (np.array([len(one) for one in side.content]) for side in (self.a, self.b))
        self.known: dict[str, Alignment | None] = {}

    def whole(self, texts: list[str]) -> list[Alignment | None]:
        """Alignment of a space and each text; None where tokens don't give back these bytes."""
        if not texts:
            return []
        a_content, b_content = self.a.content, self.b.content
        a_ids, b_ids = [self.a.ids(" " + text) for text in texts], self.b.ids(texts)
        same = [
            b"".join([a_content[i] for i in a]) == (" " + text).encode() == b"".join([b_content[i] for i in b])
            for text, a, b in zip(texts, a_ids, b_ids, strict=True)
        ]
        if not any(same):
            return [None] * len(texts)
        found = iter(align(list(compress(a_ids, same)), list(compress(b_ids, same)), self.a_lengths, self.b_lengths))
        return [next(found) if right else None for right in same]

    def texts(self, texts: list[str | None]) -> Iterator[Alignment]:
        """Alignment of each text; a text that tokens don't give back has no groups."""
        split = [parts_of(text) if text else [] for text in texts]
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        fresh = list(set(chain.from_iterable(split)) - self.known.keys())
        self.known.update(zip(fresh, self.whole(fresh), strict=True))
        for text, parts in zip(texts, split, strict=True):
            found = [self.known[part] for part in parts]
            if None in found:
                yield self.whole([text])[0] or NO_TOKENS
            elif found:
                groups, numbers = zip(*found, strict=True)
                yield ";".join(groups), b"".join(numbers)
            else:
                yield NO_TOKENS


def aligned_tokens(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_a, n_b, groups, a_linked, b_linked``.

    A is the byte-level vocabulary at ``byte_path``, B the piece vocabulary at ``piece_path``; both
    read a space and then the text, and special tokens in it as plain text. ``groups`` lists the ids
    of each group as ``a1,a2|b1;a3|b2,b3``. ``a_linked`` and ``b_linked`` hold, for each group, the
    two ids that end it together. Texts that are null, empty or not given back byte for byte by both
    have no tokens: zeros, an empty text and empty lists. Repeated rows and null ids are aligned like
    any other; other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TextAligner(byte_path, piece_path)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(begin, SLICE_ROWS)
                groups, numbers = zip(*aligner.texts(rows["text"].to_pylist()), strict=True)
                ends = np.cumsum([0, *map(len, numbers)]) // GROUP_BYTES
                a_last, b_last, a_size, b_size = np.frombuffer(b"".join(numbers), np.int32).reshape(-1, 4).T
                n_a, n_b = (np.diff(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[ends]) for sizes in (a_size, b_size))
                lists = pa.array(ends, pa.int32())
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "n_a": pa.array(n_a),
                        "n_b": pa.array(n_b),
                        "groups": pa.array(groups, pa.string()),
                        "a_linked": pa.ListArray.from_arrays(lists, pa.array(a_last)),
                        "b_linked": pa.ListArray.from_arrays(lists, pa.array(b_last)),
                    }
                )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_a long, n_b long, groups string, a_linked array<int>, b_linked array<int>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a_id, b_id, links, best`` of every linked pair of ids; ``best`` marks the most linked partners of a B id.

    Of two ids that end together, one has the other's bytes at its end. So there are at most as many
    pairs as the two vocabularies have bytes, about half a million, however large the corpus is.
    """
    pairs = aligned.select(F.explode(F.arrays_zip("a_linked", "b_linked")).alias("pair"))
    counts = pairs.groupBy(F.col("pair.a_linked").alias("a_id"), F.col("pair.b_linked").alias("b_id")).agg(F.count("*").alias("links"))
    most = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    return counts.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links to a best partner, and ``count_sum``, the corpus-wide counts of its links added up.

    The lists of linked ids are left out. ``counts`` is the result of :func:`link_counts`; the
    vocabularies bound its size, so every executor holds it. A row's links are added up where they are
    read, and one sum for each row moves on.
    """

    def code(a: str, b: str) -> Column:
        return F.shiftleft(F.col(a).cast("long"), 32) + F.col(b)

    kept = [name for name in aligned.columns if name not in ("a_linked", "b_linked")]
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    links = rows.select("_row", *kept, F.explode_outer(F.arrays_zip("a_linked", "b_linked")).alias("_link"))
    known = counts.select(code("a_id", "b_id").alias("_pair"), F.col("links").alias("_links"), F.col("best").cast("long").alias("_best"))
    found = links.withColumn("_pair", code("_link.a_linked", "_link.b_linked")).join(F.broadcast(known), "_pair", "left")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(total) for name, total in (("_best", "n_best"), ("_links", "count_sum"))]
    return found.groupBy("_row", *kept).agg(*sums).drop("_row")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document, with a digest of the groups."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(
        table(spark, folder, "documents"), os.path.join(vocabularies, BYTE_VOCABULARY), os.path.join(vocabularies, PIECE_VOCABULARY)
    )
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    n_groups = F.size("a_linked").cast("long").alias("n_groups")
    stored = written(aligned.select("doc_id", "n_a", "n_b", n_groups, digest.alias("groups_sha256"), "a_linked", "b_linked"), "aligned-tokens")
    # Token ranges of one vocabulary don't overlap, so one link ends each group.
    return with_link_counts(stored, written(link_counts(stored), "link-counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
