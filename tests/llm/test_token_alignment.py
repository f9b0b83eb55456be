"""Token alignment against a plain walk over every text's bytes."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from trailhead.llm import token_alignment

TEXTS = [
    "The quick brown fox, it's  jumping over\n\nthe lazy dog.",
    " leading and trailing ",
    "été déjà vu – naïve 漢字 🙂 é",
    "plain <|endoftext|> and <s> stay text </s>",
    "a sign ▁ that no piece gives back",
    "   ",
    "",
    None,
    "word " * 300 + "x" * 12_000,
    "The quick brown fox, it's  jumping over\n\nthe lazy dog.",
    "tab\tand \r\n line \n  ends",
    "\x00 control \x1f signs   and   spaces",
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, token_alignment.BYTE_VOCABULARY), os.path.join(folder, token_alignment.PIECE_VOCABULARY)


def plain_groups(text, vocabularies):
    """Ids of whole texts, cut at every byte where both end a token."""
    import sentencepiece
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabularies[0])
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    alphabet = token_alignment.byte_alphabet()
    if not text:
        return []
    a = [(i, bytes(alphabet[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups, left, right, x, y = [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if x <= y and a:
            i, content = a.pop()
            left.append(i)
            x += len(content)
        else:
            i, content = b.pop()
            right.append(i)
            y += len(content)
        if x == y:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_matches_a_plain_walk(spark, tmp_path, vocabularies):
    rows = [(i if i != 4 else None, text, "x", "y") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a string").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = token_alignment.document_token_alignment(spark, str(tmp_path)).collect()
    groups = [plain_groups(text, vocabularies) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for one in groups for a, b in one)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = set()
    for i, one in enumerate(groups):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in one)
        links = [(a[-1], b[-1]) for a, b in one]
        expected.add(
            (
                i if i != 4 else None,
                sum(len(a) for a, _ in one),
                sum(len(b) for _, b in one),
                len(one),
                len(links),
                sum(counts[link] == most[link[1]] for link in links),
                sum(counts[link] for link in links),
                hashlib.sha256(text.encode()).hexdigest() if one else "",
            )
        )
    assert sum(bool(one) for one in groups) >= 8
    assert len(found) == len(TEXTS)
    assert {tuple(row) for row in found} == expected


def test_without_texts(spark, vocabularies):
    empty = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.aligned_tokens(empty, *vocabularies)
    assert token_alignment.with_link_counts(aligned, token_alignment.link_counts(aligned)).count() == 0
    blank = token_alignment.aligned_tokens(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), *vocabularies)
    found = token_alignment.with_link_counts(blank, token_alignment.link_counts(blank)).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, "", 0, 0), (2, 0, 0, "", 0, 0)]


def test_small_part_memory_changes_nothing(monkeypatch, vocabularies):
    texts = [text for text in TEXTS if text]
    whole = list(token_alignment.TextAligner(*vocabularies).texts(texts))
    monkeypatch.setattr(token_alignment, "KNOWN_PARTS", 3)
    aligner = token_alignment.TextAligner(*vocabularies)
    assert [one for text in texts for one in aligner.texts([text])] == whole
