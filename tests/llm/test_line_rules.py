"""Line cleaning and measures of whole texts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from trailhead.llm import line_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words string, lines string, _words string, _lines string, word_chars string, kept string"
PROSE = "The committee met on Tuesday to discuss the new timetable, and agreed to vote on it next week."


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def made_texts() -> list[str | None]:
    rng = random.Random(7)
    texts = [None, "", " \t\n\x0b ", "one", "same " * 40, "a b c d e f g h " * 2, "a b c d e f g h a b c d e f g", "é # 🙂 <b>\r\n" * 9]
    texts += [" ".join(rng.choices("abc", k=rng.randint(5, 60))) for _ in range(60)]
    passage = " ".join(f"w{n}" for n in range(12))
    texts += [f"{passage} x{i} y z.\n\n{' '.join(f'v{n}' for n in range(i))} {passage}" for i in range(0, 90, 15)]
    return [*texts, " ".join(f"w{n % 15_000}" for n in range(20_000))]


def test_measures_match_plain_python(spark):
    texts = made_texts()
    rows = [(i if i % 9 else None, text, *"abcdef") for i, text in enumerate(texts)]
    judged = line_rules.judge_texts(spark.createDataFrame(rows, SCHEMA).repartition(4))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = Counter(tuple(row) for row in judged.select("doc_id", *columns).collect())
    assert found == Counter((i if i % 9 else None, *plain_measures(text)) for i, text in enumerate(texts))


def test_lines_fail_by_rule(spark):
    lines = {
        PROSE: None,
        "He asked: why now?": None,
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!! SHOES!!": "punctuation",
        "odd%%% signs### stuck&&& to words.": "punctuation",
        "News. | Sport. | Weather. | Travel.": "navigation",
        "Sign in.": "navigation",
        "Released under the MIT License.": "boilerplate",
        f"{PROSE} {PROSE} The paper was later released under a permissive licence.": None,
        "   ": "",
    }
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None)], "doc_id long, text string")
    found = {row.doc_id: row for row in line_rules.clean_lines(docs).collect()}
    assert found[1].clean_text.split("\n") == [line for line, rule in lines.items() if rule is None]
    assert {one.line: one.rule for one in found[1].failed_lines} == {line: rule for line, rule in lines.items() if rule}
    assert (found[2].clean_text, found[2].failed_lines) == ("", [])


def test_texts_that_lose_too_much_are_rejected(spark):
    # Made-up pages: prose with some notices, and a menu with little prose.
    texts = [f"{PROSE}\n{PROSE} Nobody objected.\nAll rights reserved.", PROSE + "\n" + "\n".join(f"first{n} | second{n} | third{n} |" for n in range(12))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    verdicts = {row.doc_id: (row.base_failed, row.kept) for row in line_rules.judge_texts(docs, max_repeated_percent=100).collect()}
    assert verdicts == {0: (False, True), 1: (False, False)}
    lenient = line_rules.judge_texts(docs, max_repeated_percent=100, max_lost_percent=90)
    assert lenient.where("kept").count() == 2
    assert line_rules.judge_texts(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, PROSE)], "doc_id long, text string")
    plan = line_rules.judge_texts(docs).withColumn("n", F.size("failed_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
