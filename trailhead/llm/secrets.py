"""Finding secrets with a trigram inverted index.

Each rule's pattern gives a Boolean query over trigrams. Postings of the trigrams that the queries
name are stored as an index; intersecting them yields the few texts that a rule can match, and only
those are verified with the pattern. A rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.secret_rules import RULES, SecretRule, trigram_query
from trailhead.llm.shared_files import table, written

#: log2 of the cells in which candidates are marked, and the cells in one row of the bitmap.
CELL_BITS, BUCKET_CELLS = 26, 32_768


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The stored index: a row ``trigram, id`` for each of ``trigrams`` that a text (id, text) holds in lower case."""
    low = docs.select("id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    postings = low.select("id", F.explode(held).alias("trigram"))
    return written(postings.distinct().repartitionByRange("trigram", "id").sortWithinPartitions("trigram", "id"), "trigram-index")


def candidates(postings: DataFrame, queries: dict[str, frozenset[frozenset[str]]]) -> DataFrame:
    """Ids that satisfy at least one query, with the kinds they satisfy in ``kinds``."""
    grams = postings.groupBy("id").agg(F.collect_set("trigram").alias("grams"))

    def satisfied(ways: frozenset[frozenset[str]]) -> Column:
        whole = [F.size(F.array_except(F.array(*map(F.lit, sorted(way))), "grams")) == 0 for way in ways]
        return reduce(lambda a, b: a | b, whole)

    kinds = F.array_compact(F.array(*[F.when(satisfied(ways), F.lit(kind)) for kind, ways in queries.items()]))
    return grams.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def candidate_marks(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """A bitmap over hashes of ids for each of ``kinds``, in rows of 4 KB: ``bucket, marks_0, marks_1, ...``.

    It has a fixed size, so every executor can hold it, and the texts stay where they are read. An id
    that shares a marked cell is verified needlessly, which changes no result.
    """
    cell = F.pmod(F.xxhash64("id"), F.lit(1 << CELL_BITS))
    rows = found.where("id is not null").select((cell / BUCKET_CELLS).cast("int").alias("bucket"), (cell % BUCKET_CELLS).alias("place"), "kinds")
    marks = [F.bitmap_construct_agg(F.when(F.array_contains("kinds", kind), F.col("place"))).alias(f"marks_{i}") for i, kind in enumerate(kinds)]
    return rows.groupBy("bucket").agg(*marks)


def marked(marks: Column, place: Column) -> Column:
    """Whether the bit at ``place`` is set in the bitmap ``marks``; false without a bitmap."""
    byte = F.conv(F.hex(F.substring(marks, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def spans_of(rule: SecretRule, rank: int, text: Column) -> Column:
    """Array of ``(start, rank, end)`` of the rule's matches in ``text``, in code points.

    Spark gives matches but not their places; those follow from the lengths of the pieces between them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("skip"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(so_far: Column, match: Column) -> Column:
        begin = so_far["at"] + match["skip"]
        end = begin + F.coalesce(match["long"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        spans = F.when(match["value"] >= rule.min_length, F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(matches, start, step, lambda done: done["spans"])
    # Most candidates hold no match at all, which this finds in one pass.
    return F.when(F.regexp_like(text, pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_<kind>`` for each rule, and ``spans``.

    ``spans`` lists ``kind:start:end`` by start, then by the order of ``rules``; ends are exclusive
    and places count code points. Null text counts as empty. Rows without an id, which the index
    cannot name, are scanned fully; rows sharing an id are each verified. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = {rule.kind: ways for rule in rules if (ways := trigram_query(rule.pattern)) is not None}
    if queries:
        trigrams = sorted({gram for ways in queries.values() for way in ways for gram in way})
        marks = candidate_marks(candidates(trigram_postings(rows, trigrams), queries), list(queries))
        cell = F.pmod(F.xxhash64("id"), F.lit(1 << CELL_BITS))
        placed = rows.withColumns({"bucket": (cell / BUCKET_CELLS).cast("int"), "place": cell % BUCKET_CELLS})
        rows = placed.join(F.broadcast(marks), "bucket", "left")
    text, found = F.col("text"), []
    for rank, rule in enumerate(rules):
        spans = spans_of(rule, rank, text)
        if rule.kind in queries:
            possible = F.col("id").isNull() | marked(F.col(f"marks_{list(queries).index(rule.kind)}"), F.col("place"))
            spans = F.when(possible, spans).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int>>"))
        found.append(spans.alias(f"spans_{rank}"))
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    written_out = F.transform(
        F.array_sort(F.concat(*[f"spans_{rank}" for rank in range(len(rules))])),
        lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string")),
    )
    return rows.select("id", *found).select(
        F.col("id").alias(id_col),
        *[F.size(f"spans_{rank}").cast("long").alias(f"n_{rule.kind}") for rank, rule in enumerate(rules)],
        F.array_join(written_out, ",").alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials left in every document, with a digest of their places."""
    found = find_secrets(table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2(F.col("spans").cast("binary"), 256)).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
