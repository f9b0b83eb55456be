"""The toxicity network learns, and token packing keeps every token."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from trailhead.llm import gated_network, packing, toxicity


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    (block,) = toxicity.windowed(pa.array(["one two three one four " * 30]))
    p = {name: value.astype(np.float64) for name, value in gated_network.new_parameters(rng).items()}
    windows, labels, keep = block.windows[:1, :12], np.ones(1), np.ones(len(block.vocabulary.words))
    _, grads = gated_network.gradients(p, block.vocabulary, windows, labels, keep)
    for name in ("forward_new_state", "backward_reset_in", "forward_out", "forward_update_bias"):
        place = (0,) * p[name].ndim
        losses = []
        for step in (1e-3, -1e-3):
            moved = {**p, name: p[name].copy()}
            moved[name][place] += step
            losses.append(gated_network.gradients(moved, block.vocabulary, windows, labels, keep)[0])
        assert abs((losses[0] - losses[1]) / 2e-3 - grads[name][place]) < 1e-3


def test_model_finds_held_out_marks():
    # Made-up texts; a few marked words stand for toxic ones.
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for i in range(400):
        words = [f"plain{n}" for n in rng.integers(0, 300, 80)]
        if i % 2:
            for at in rng.integers(0, 80, 4):
                words[at] = f"vile{rng.integers(0, 5)}"
        texts.append(" ".join(words))
        labels.append(i % 2)
    model = toxicity.fit(pa.array(texts[:300]), np.array(labels[:300], float))
    scores = toxicity.document_features(model.parameters, pa.array([*texts[300:], "", None])) @ model.document
    assert ((scores[:100] > 0) == np.array(labels[300:], bool)).mean() > 0.95
    assert np.isfinite(scores).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_packed_tokens_are_those_of_whole_texts(spark):
    from tokenizers import Tokenizer

    texts = ["Hello, world! It's  fine\n\n", None, "", "word " * 500, "ÉTÉ déjà vu 123 <b>"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    found = packing.pack_documents(docs, packing.default_vocabulary(), 128).collect()
    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    expected = set()
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(i, k, s, len(ids[s : s + 128]), zlib.crc32(ids[s : s + 128].tobytes())) for k, s in enumerate(range(0, len(ids), 128))}
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == expected
