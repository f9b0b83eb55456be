"""Corpus operators against plain versions on small tables with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailhead.llm import exact_dedup, kd_tree, main_text, mixing, near_duplicates, packing, packing_plan, repeated_passages, secrets, sharding, vector_search
from trailhead.llm.joining import connect, joining_pairs
from trailhead.llm.secret_rules import ASSIGNMENT, HEX_STRING, trigram_query
from trailhead.llm.word_hashes import hashed_words

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, key string, size string, component string, words string, source string"


def sentence(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 5000, words))


def corpus() -> list[tuple[int | None, str | None]]:
    base = sentence(1, 300)
    near = base.split()
    near[150] = "changed"
    return [
        (1, base),
        (2, base.replace(" ", "  \n", 5)),
        (3, " ".join(near)),
        (4, None),
        (5, ""),
        (6, "two words"),
        (7, "Two\tWords"),
        (8, sentence(2, 40) + " " + " ".join(base.split()[100:160])),
        (9, "same " * 60),
        (10, sentence(3, 30_000)),
        (11, "été déjà vu " * 10),
        (12, " \t\n "),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns carry names that the operators use inside.
    rows = [(i, t, "x", "y", "z", None, "w", "s1" if i % 3 else None) for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_copies(docs, key_bits):
    groups: dict[str, list[int]] = {}
    for i, text in corpus():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, key_bits=key_bits, bucket_entries=2).collect()} == expected


def test_directory_splits_overfull_buckets(spark):
    entries = spark.createDataFrame([(c,) for c in (0, 1, 2, 3, 40_000)], "cell int")
    found = {r.cell: (r.depth, r.bucket) for r in exact_dedup.directory(entries, 2).collect()}
    assert found[40_000] == (1, 32_768)
    assert found[0] == found[1] != found[2] == found[3]


def test_shards_keep_equal_texts_together_without_gaps(docs):
    rows = sharding.shard_documents(docs.union(docs), 3).collect()
    text = dict(corpus())
    assert len(rows) == 24
    shard_of = {}
    for row in rows:
        assert row.size == len((text[row.doc_id] or "").encode()) + 8
        assert row.text_crc32 == zlib.crc32((text[row.doc_id] or "").encode())
        assert shard_of.setdefault(text[row.doc_id] or "", row.shard) == row.shard
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_minimax_cuts_are_optimal():
    rng = np.random.default_rng(4)
    for _ in range(30):
        sizes = rng.integers(1, 50, 9).tolist()

        def worst(cuts, sizes=sizes):
            return max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, 9]))

        best = min(worst(cuts) for cuts in itertools.combinations(range(1, 9), 2))
        assert worst(sharding.minimax_cuts(sizes, 3)[1:]) == best


@pytest.mark.parametrize("part", [0.04, 0.08, 0.33])
def test_a_large_copy_group_leaves_the_other_shards_near_equal(part):
    sizes = np.random.default_rng(8).integers(50, 150, 20_000).tolist()
    sizes[9_000] = int(sum(sizes) * part / (1 - part))
    held = np.bincount(sharding.shard_of_groups(sizes, 24), sizes, 24)
    others = np.sort(held)[:-1]
    assert held.max() <= max(sizes[9_000], 1.02 * sum(sizes) / 24)
    assert others.min() >= 0.95 * others.max()


def test_copies_of_one_text_do_not_empty_other_shards(spark):
    rows = [(i, "copy " * 40 if i % 3 else sentence(i, 30)) for i in range(900)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 6)
    sizes = sorted(r.size for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect())
    assert len(sizes) == 6
    assert sizes[0] >= 0.9 * sizes[-2]


def test_a_crowded_bitmap_changes_no_secret(spark, monkeypatch):
    # Made-up credentials.
    texts = ["token: abcdefgh12", "nothing here", "AKIA" + "Z" * 16, "password" + "=x" * 9] * 5
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(row) for row in secrets.find_secrets(rows).collect()}
    monkeypatch.setattr(secrets, "CELL_BITS", 1)
    assert {tuple(row) for row in secrets.find_secrets(rows).collect()} == found
    assert sum(row[1] + row[2] for row in found) == 15


def test_secrets_match_plain_patterns(spark):
    # Made-up credentials.
    texts = [
        'password = "hunter2hunter2" token=short secret: abcdefghijk',
        "token=secret: abcdefghijk é API_KEY:'0123456789abcdef0123456789abcdef'",
        "AKIAABCDEFGHIJKL AKIASHORT " + "0f" * 40,
        None,
        "",
    ]
    rows = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (0, texts[2])], "doc_id long, text string")
    patterns = [
        ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
        ("access", "AKIA[A-Z0-9]+", 16, 0),
        ("hex", "[0-9a-f]+", 32, 0),
    ]

    def plain(text):
        found = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern, least, group) in enumerate(patterns)
            for m in re.finditer(pattern, text or "")
            if len(m[group]) >= least
        ]
        return ",".join(span for *_, span in sorted(found))

    got = sorted(r.spans for r in secrets.find_secrets(rows).collect())
    assert got == sorted(plain(t) for t in [*texts, texts[0], texts[2]])


def test_trigram_queries():
    assert trigram_query(HEX_STRING.pattern) is None
    assert frozenset({"tok", "oke", "ken"}) in trigram_query(ASSIGNMENT.pattern)


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in corpus():
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.permutations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    expected = {(i, len(sets[i]), component[i]) for i in sets}
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == expected


def edited_family(texts: int) -> list[str]:
    """Made-up texts, each with one more word changed than the one before, so that only neighbours are similar."""
    words = sentence(11, 200).split()
    return [" ".join(f"new{k}" if k < 40 * step / 10 else word for k, word in enumerate(words)) for step in range(texts)]


@pytest.mark.parametrize("part_sets", [2_048, 7])
def test_a_group_of_edited_texts_gives_no_more_pairs_than_sets(spark, monkeypatch, part_sets):
    monkeypatch.setattr(near_duplicates, "PART_SETS", part_sets)
    found, links_by_group = [], near_duplicates.links_by_group

    def counted(rows, keys, links):
        pairs = links_by_group(rows, keys, links)
        found.append((rows.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(near_duplicates, "links_by_group", counted)
    # Every tenth text is alone: most of its words are its own.
    texts = [f"{text} {sentence(100 + i, 45)}" if i % 10 == 9 else text for i, text in enumerate(edited_family(40))]
    words = [text.split() for text in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in words]
    expected = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((expected[a], expected[b]))
            expected = [low if label == high else label for label in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()] == expected
    assert len(found) == 2
    assert all(pairs <= rows for rows, pairs in found)


@pytest.mark.parametrize("batch", [1, 3, 4, 1000])
def test_groups_are_whole_however_rows_are_batched(spark, batch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    rows = spark.createDataFrame([(group, 100 * group + k) for group in range(40) for k in range(1 + group % 6)], "g long, node long")

    def ends(group: pa.Table) -> np.ndarray:
        nodes = np.sort(group["node"].to_numpy())
        return np.array([[nodes[0]], [nodes[-1]]])

    spark.conf.set(name, batch)
    try:
        found = sorted(tuple(r) for r in near_duplicates.links_by_group(rows, ["g"], ends).collect())
    finally:
        spark.conf.set(name, before)
    assert found == [(100 * group, 100 * group + group % 6) for group in range(40) if group % 6]


def test_joining_pairs_connect_what_all_similar_pairs_connect():
    rng = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(100) < 0.93], rng.integers(200, 10_000, 3).astype(np.uint64)])) for _ in range(60)]
    for sides in (np.arange(60), np.arange(60) % 2):
        labels = np.arange(60)
        labels[:2] = 0
        for a, b in itertools.combinations(range(60), 2):
            if sides[a] != sides[b] and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b])):
                labels[labels == labels[b]] = labels[a]
        a, b = joining_pairs(sets, np.maximum(np.arange(60), 1), sides, 80)
        joined = np.arange(60)
        joined[:2] = 0
        connect(joined, a, b)
        assert len(a) < 60
        assert (np.equal.outer(labels, labels) == np.equal.outer(joined, joined)).all()


def test_repeated_passages_match_plain_scan(docs):
    seen, expected = set(), set()
    for i, text in sorted(corpus()):
        words = WORDS.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected.add((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    assert {tuple(r) for r in repeated_passages.remove_repeats(docs).collect()} == expected


def test_packing_plan_fills_sequences_without_gaps():
    rng = np.random.default_rng(5)
    lengths, counts = np.unique(rng.integers(1, 65, 3000), return_counts=True)
    given = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    sequences: dict[int, list[tuple[int, int]]] = {}
    for slot in packing_plan.packing_plan(given, 64):
        for k in range(slot.last_rank - slot.first_rank + 1):
            sequences.setdefault(slot.sequence + k, []).append((slot.offset, slot.length))
    for held in sequences.values():
        held.sort()
        assert [offset for offset, _ in held] == [0, *itertools.accumulate(length for _, length in held)][:-1]
        assert sum(length for _, length in held) <= 64
    assert sum(len(held) for held in sequences.values()) == sum(given.values())
    assert len(sequences) <= 1.02 * sum(n * c for n, c in given.items()) / 64 + 1


def test_main_text_leaves_furniture_out():
    page = """<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class="cookie-notice">We use</div>
    <article><h1>Head &amp; line</h1><p>One <b>bo</b>ld\n text<p>Last.<div class="comments">Nice!</div></article><footer>&copy;</footer>"""
    assert main_text.main_text(page) == "Head & line One bold text Last."
    assert main_text.main_text(None) == main_text.main_text("<p></p>") == ""
    plain = f"<div>Home</div><nav>Menu</nav><div>{'long text ' * 20}</div>"
    assert main_text.main_text(plain) == ("long text " * 20).strip()


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><meta charset=utf-8><title>T</title><script>var a = '<body>'</script><body><article>{}</article>",
        "<head><title>T</title><link rel=x><article>{}</article>",
        "<head><title>T<body><article>{}</article>",
        "<article><button>{}</article>",
        "<article><button><p>{}</p></article><button>Send</button>",
        "<article><select>{}</article>",
        "<article><object data=x>{}</article>",
        "<article><footer>{}</article>",
        "<article>{}</article><script>let text = 1",
    ],
)
def test_elements_without_an_end_leave_the_page(page):
    assert main_text.main_text(page.format("<h1>Head</h1><p>One line.")) == "Head One line."


def test_short_text_between_adverts_stays_in_the_article():
    advert, long = '<div class="advert">Buy</div>', "long text " * 20
    page = f"<div>Home</div><nav>Menu</nav><h1>Head</h1>{advert}<div>{long}</div>{advert}<div>Short.</div>{advert}<div>{long}</div>{advert}<p>The end.</p><nav>Menu</nav><div>Imprint</div>"
    assert main_text.main_text(page) == f"Head {long}Short. {long}The end."


@pytest.mark.parametrize(
    "element, kept",
    [
        ('<div class="ad-content">{}</div>', False),
        ('<div class="newsletter-body">{}</div>', False),
        ('<div class="sidebar-content">{}</div>', False),
        ('<div class="footer-text">{}</div>', False),
        ('<div class="related-story">{}</div>', False),
        ('<div class="social">{}</div>', False),
        ('<p class="hidden">{}</p>', False),
        ("<p hidden>{}</p>", False),
        ('<div class="social history">{}</div>', True),
        ('<div class="has-sidebar">{}</div>', True),
        ('<div class="article-header">{}</div>', True),
        ('<p class="md:flex hidden lg:block">{}</p>', True),
        ('<p data-id="comments" title="hidden">{}</p>', True),
    ],
)
@pytest.mark.parametrize("page", ["<article><p>{0}</p>{1}<p>{0}</p></article>", "<body><p>{0}</p>{1}<p>{0}</p></body>"])
def test_names_of_elements_tell_furniture_from_the_article(page, element, kept):
    long = ("long text " * 20).strip()
    expected = [long, "Inner part.", long] if kept else [long, long]
    assert main_text.main_text(page.format(long, element.format("Inner part."))) == " ".join(expected)


def test_ends_of_elements_match_a_plain_walk():
    rng = random.Random(8)
    for _ in range(300):
        html = "".join(rng.choice(["<div>", "</div>", "<DIV id=a>", "<divide>", "text"]) for _ in range(12))
        ends = main_text.ElementEnds(html)
        for start in re.finditer(r"<div\b[^>]*>", html, re.I):
            depth, end = 0, None
            for tag in re.finditer(r"<(/?)div\b[^>]*>", html[start.start() :], re.I):
                depth += -1 if tag[1] else 1
                if not depth:
                    end = start.start() + tag.end()
                    break
            assert ends.end("div", start.start()) == end


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.normal(size=4).round(1).tolist() for i in range(60)}
    rows = [*vectors.items(), (100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4), (104, [])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, 5)
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in range(0, 60, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_scores_beyond_exact_doubles_are_whole(spark):
    rng = np.random.default_rng(12)
    vectors = rng.integers(250_000, 300_000, (40, 8))
    rows = spark.createDataFrame(list(enumerate(vectors.astype(float).tolist())), "vec_id long, embedding array<double>")
    whole = [[int(x) * 1024 for x in v] for v in vectors]
    expected = set()
    for q in range(0, 40, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i], strict=True)), i) for i in range(40) if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert max(r[3] for r in expected) > 2**53
    assert {tuple(r) for r in vector_search.nearest_vectors(rows, F.col("vec_id") % 10 == 0, 5).collect()} == expected


def test_queries_meet_all_shards_without_the_driver(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 30)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    vectors = np.random.default_rng(9).integers(-9, 9, (100, 3))
    rows = spark.createDataFrame(list(enumerate(vectors.astype(float).tolist())), "vec_id long, embedding array<double>")

    plain = type(rows).collect

    def collect(df):
        assert not {"vec_id", "vector", "query_id"} & set(df.columns)
        return plain(df)

    with monkeypatch.context() as patched:
        patched.setattr(type(rows), "collect", collect)
        found = vector_search.nearest_vectors(rows, F.col("vec_id") % 8 == 0, 4)
    expected = set()
    for q in range(0, 100, 8):
        best = sorted((-int(vectors[q] @ vectors[i]) * 1024**2, i) for i in range(100) if i != q)[:4]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == expected


def test_tree_search_skips_no_better_vector(monkeypatch):
    monkeypatch.setattr(kd_tree, "LEAF_VECTORS", 4)
    rng = np.random.default_rng(7)
    vectors = rng.integers(-9, 9, (200, 3)).astype(float)
    ids = np.arange(200)
    found = kd_tree.search(vectors, ids, vectors[:5], ids[:5], 7, np.full(5, -np.inf))
    for q in range(5):
        scores = sorted(((-vectors[q] @ vectors[i], i) for i in range(200) if i != q))[:7]
        assert [(i, -s) for s, i in scores] == [(i, s) for query, i, s in found if query == q]


def test_mix_meets_its_weights(spark):
    rows = [(i, sentence(i, 20), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, max_repeats=1.5)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == 2700
    assert abs(counts["small"] - 450) <= 10
    assert mixed.select("doc_id").distinct().count() == 3000
    passes = mixing.passes_for({"a": 900, "b": 100}, None, 0.8)
    shares = np.array([900 * passes["a"], 100 * passes["b"]]) / (900 * passes["a"] + 100 * passes["b"])
    assert abs(-(shares * np.log2(shares)).sum() - 0.8) < 1e-6


def test_mix_keeps_its_weights_from_beginning_to_end(spark):
    rows = [(i, sentence(i, 20), "big" if i % 10 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    read = sorted((r.mix_at, r.source) for r in mixing.mix_sources(docs, max_repeats=1.5).collect())
    assert 0 <= read[0][0] and read[-1][0] < 1
    share = sum(source == "small" for _, source in read) / len(read)
    for begin in range(0, len(read) - 500, 500):
        part = [source for _, source in read[begin : begin + 500]]
        assert abs(part.count("small") / 500 - share) < 0.05


@pytest.mark.parametrize("bits", [0.2, 0.4, 0.469, 0.9])
def test_mix_meets_entropies_on_both_sides_of_the_sources_own(bits):
    words = {"a": 900, "b": 100}
    passes = mixing.passes_for(words, None, bits)
    shares = np.array([words[s] * passes[s] for s in words]) / sum(words[s] * passes[s] for s in words)
    assert abs(-(shares * np.log2(shares)).sum() - bits) < 1e-6
    assert min(passes.values()) == pytest.approx(1)


def test_mix_refuses_an_entropy_that_no_exponent_gives():
    with pytest.raises(ValueError, match="times"):
        mixing.passes_for({"a": 900, "b": 100}, None, 0.0)
    assert mixing.passes_for({"a": 900}, None, 0.0) == {"a": 1.0}


def test_mix_takes_any_column_names(spark):
    names = ["doc_id", "text", "source", "budget_source", "total", "passes", "reads", "_mix_source", "Mix_Pass", "read"]
    docs = spark.createDataFrame([(i, "a b", None if i % 2 else "s", *"abcdefg") for i in range(6)], "doc_id long, " + ", ".join(f"{n} string" for n in names[1:]))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [n for n in names if n != "Mix_Pass"] + ["mix_pass", "mix_block", "mix_at"]
    assert sorted(tuple(r)[:9] for r in mixed.drop("source").collect())[0][:5] == (0, "a b", "a", "b", "c")
    assert mixed.select("doc_id").distinct().count() == 6


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.exact_duplicates, secrets.find_secrets, near_duplicates.near_duplicates, repeated_passages.remove_repeats, mixing.mix_sources, lambda d: sharding.shard_documents(d, 3)],
)
def test_empty_tables_give_no_rows(empty, operator):
    assert operator(empty).count() == 0


def test_token_ids_match_the_plain_tokenizer():
    """Texts of odd neighbours: accents after letters, contractions, special tokens, signs beyond ASCII."""
    rng = random.Random(5)
    parts = ["a", "T", "h", "I", "'", "s", "re", "LL", ".", ",", "é", "É", "…", "̱", "̇", "̸", "<", "=", "K", "Σ", " ", "\n", " ", "7", "中"]
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000))]
    special = ["a<|endoftext|>B", "<|ENDOFTEXT|>", "Plain Words."]
    for batch in (texts, texts + special):
        tokens = packing.WordTokens(packing.default_vocabulary())
        plain = tokens.tokenizer.encode_batch([text or "" for text in batch], add_special_tokens=False)
        assert [ids.tolist() for ids in tokens.texts(pa.array(batch))] == [code.ids for code in plain]


def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 2)
    tokens = packing.WordTokens(packing.default_vocabulary())
    first, again = ([ids.tolist() for ids in tokens.texts(pa.array(["one two three four", "two"]))] for _ in range(2))
    assert first == again and first[1] == first[0][1:2]


def test_words_of_large_batches_are_hashed_in_little_memory():
    texts = pa.array([sentence(seed, 2_000) for seed in range(400)])
    sum(len(words.hashes) for words in hashed_words(texts))
    tracemalloc.start()
    try:
        count = sum(len(words.hashes) for words in hashed_words(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert count == 800_000 and peak < 64 << 20, peak
