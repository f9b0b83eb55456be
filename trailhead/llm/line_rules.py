"""Cleaning texts line by line, and rejecting those of which too little is left.

Each line is judged on its own: by its punctuation, as navigation, as boilerplate. Lines that fail are
taken out first. A text is then rejected if that took too much of it, or if the whole of it is too
short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.llm.shared_files import table

#: Characters between words, and the same as a pattern.
WHITE_SPACE, BETWEEN_WORDS = " \t\n\x0b\f\r", r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words of a window that must not come twice.
WINDOW_WORDS = 8

#: The end of a sentence or clause, within a line or at its end.
SENTENCE_END = r"""[.!?…:;。！？]["')\]»”’]*(\s|$)"""
#: The end of a word that signs are stuck to, as in "word%%%" or "WORD!!".
STUCK_SIGNS = r"([#*$%&<>|~^=_+]{2,}|[!?]{2,})(?=\s|$)"
#: What parts the entries of a menu.
MENU_MARK = r"[|•·»›>](?=\s|$)"
#: Lines of a page's controls, whole.
MENU_ENTRY = (
    r"(?i)^\W*(home|menu|search|log ?in|log ?out|sign (in|up|out)|register|next|previous|back( to top)?|top|share( this)?|print|"
    r"read more|more|contact( us)?|about( us)?|help|faq|sitemap|skip to content|comments?|reply|follow us)\W*$"
)
#: Notices on licences, rights, cookies and subscriptions.
NOTICE = (
    r"(?i)(all rights reserved|licen[sc]ed under|released under|public license|creative commons|copyright|©|terms of (use|service)|"
    r"privacy policy|(uses?|accept|our) cookies|(enable|requires) javascript|subscribe|newsletter)"
)
#: Longer lines are prose that mentions such things.
NOTICE_WORDS = 25


def badly_punctuated(line: Column, n_words: Column) -> Column:
    """No sentence or clause ends in the line, or signs are stuck to over a third of its words."""
    return ~F.regexp_like(line, F.lit(SENTENCE_END)) | (F.regexp_count(line, F.lit(STUCK_SIGNS)) * 3 > n_words)


def navigation(line: Column, n_words: Column) -> Column:
    """A menu: one of its entries alone, or a row of them with at least one mark for every five words."""
    marks = F.regexp_count(line, F.lit(MENU_MARK))
    return F.regexp_like(line, F.lit(MENU_ENTRY)) | ((marks >= 3) & (marks * 5 >= n_words))


def boilerplate(line: Column, n_words: Column) -> Column:
    """A short line with a notice."""
    return (n_words <= NOTICE_WORDS) & F.regexp_like(line, F.lit(NOTICE))


LINE_RULES: dict[str, Callable[[Column, Column], Column]] = {
    "punctuation": badly_punctuated,
    "navigation": navigation,
    "boilerplate": boilerplate,
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS, -1), "")


def length_without(text: Column, characters: str) -> Column:
    """Code points of ``text`` other than ``characters``."""
    return F.length(F.translate(text, characters, "")).cast("long")


def clean_lines(docs: DataFrame, rules: dict[str, Callable[[Column, Column], Column]] = LINE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, text, clean_text, failed_lines``.

    ``clean_text`` has the lines with a word that pass all ``rules``, in order; ``failed_lines`` is an
    array of ``rule, line`` for the others, each with the first rule that it fails. Null text counts as
    empty. Repeated rows and null ids are cleaned like any other; other columns are ignored.
    """

    def judged(line: Column) -> Column:
        n_words = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
        failed = F.coalesce(*[F.when(fails(line, n_words), F.lit(name)) for name, fails in rules.items()], F.lit(None).cast("string"))
        return F.struct(failed.alias("rule"), line.alias("line"))

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    judged_rows = rows.select(id_col, "text", F.transform(lines, judged).alias("lines"))
    clean = F.transform(F.filter("lines", lambda one: one["rule"].isNull()), lambda one: one["line"])
    return judged_rows.select(
        id_col, "text", F.array_join(clean, "\n").alias("clean_text"), F.filter("lines", lambda one: one["rule"].isNotNull()).alias("failed_lines")
    )


def with_repeated_words(rows: DataFrame, words: str, name: str) -> DataFrame:
    """``rows`` with ``name``: how many of the array ``words`` lie in windows that come twice or more in it.

    Hashes rule out most texts at once; the windows of the others are compared word by word.
    """
    starts = F.when(F.size(words) >= WINDOW_WORDS, F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1))
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)))
    hashed = rows.withColumn("_hashes", hashes)

    def window(at: Column) -> Column:
        return F.struct(F.array_join(F.slice(words, at, WINDOW_WORDS), " ").alias("words"), at.alias("at"))

    may_repeat = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = hashed.withColumn("_windows", F.when(may_repeat, F.sort_array(F.transform(starts, window)))).drop("_hashes")

    def comes_again(one: Column, place: Column) -> Column:
        beside = [F.get("_windows", place + step)["words"] == one["words"] for step in (-1, 1)]
        return reduce(lambda a, b: F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False)), beside)

    repeated = F.sort_array(F.transform(F.filter("_windows", comes_again), lambda one: one["at"]))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("covered"))

    def cover(so_far: Column, at: Column) -> Column:
        end = at + WINDOW_WORDS
        return F.struct(end.alias("end"), (so_far["covered"] + end - F.greatest(at, so_far["end"])).alias("covered"))

    covered = F.aggregate(repeated, nothing, cover, lambda done: done["covered"])
    return ordered.withColumn(name, F.coalesce(covered, F.lit(0).cast("long"))).drop("_windows")


def judge_texts(
    docs: DataFrame,
    rules: dict[str, Callable[[Column, Column], Column]] = LINE_RULES,
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_lost_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """:func:`clean_lines` with measures of the whole text and a verdict, without ``text``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one), ``n_repeat_words`` (words in windows of eight that come twice or more);
    ``base_failed`` if there are under ``min_words`` words or over ``max_repeated_percent`` of them are
    repeated; ``kept`` unless that holds or failed lines took over ``max_lost_percent`` of ``word_chars``.
    """
    text = F.col("text")
    with_words = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    measured = clean_lines(docs, rules, id_col, text_col).select(
        id_col,
        "clean_text",
        "failed_lines",
        words_of(text).alias("_words"),
        length_without(text, WHITE_SPACE).alias("word_chars"),
        (F.length(text) - length_without(text, SYMBOLS)).alias("n_symbols"),
        with_words.alias("_lines"),
    )
    counted = with_repeated_words(measured, "_words", "n_repeat_words").select(
        id_col,
        "clean_text",
        "failed_lines",
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    left = length_without(F.col("clean_text"), WHITE_SPACE)
    enough = 100 * left >= (100 - max_lost_percent) * F.col("word_chars")
    return counted.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & enough)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, with the number of lines that failed each rule."""
    judged = judge_texts(table(spark, folder, "documents"))
    rules = F.transform("failed_lines", lambda one: one["rule"])
    failed = [(F.size(rules) - F.size(F.array_remove(rules, name))).cast("long").alias(f"n_{name}_lines") for name in LINE_RULES]
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *failed
    )
