"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the sum of a vector of its own and the mean vector of its character n-grams, so
words never seen in training still carry their spelling. One layer reads each window forwards and
one backwards; attention weighs the places, and the weighted sum gives the window's logit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trailhead.llm.word_hashes import Words, byte_hashes

TABLE_ROWS = 1 << 15
INPUTS, HIDDEN = 8, 8
GATES = ("reset", "update", "new")
#: Lengths in bytes of the character n-grams.
GRAMS = (4,)
#: Bytes at either end of a word that also count as a beginning and an ending.
EDGE = 5
BATCH_WINDOWS = 8192


class Vocabulary(NamedTuple):
    """Distinct words: each one's row of the word table, and the rows of its n-grams one after the other."""

    words: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def vocabulary_of(words: Words, where: np.ndarray) -> Vocabulary:
    """The spelling of the words at indexes ``where``; the first and last n-gram also count as such."""
    starts, ends = words.starts[where], words.ends[where]
    begin, end, owner, mark = [], [], [], []
    for length in GRAMS:
        many = np.maximum(ends - starts - length + 1, 0)
        of = np.repeat(np.arange(len(where)), many)
        at = starts[of] + np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
        begin, end, owner, mark = [*begin, at], [*end, at + length], [*owner, of], [*mark, np.zeros(len(of), np.uint64)]
    edge = np.minimum(ends - starts, EDGE)
    for code, a, b in ((1, starts, starts + edge), (2, ends - edge, ends)):
        begin, end, owner, mark = [*begin, a], [*end, b], [*owner, np.arange(len(where))], [*mark, np.full(len(where), code, np.uint64)]
    owner = np.concatenate(owner)
    hashes = byte_hashes(words.data, np.concatenate(begin), np.concatenate(end)) + np.concatenate(mark)
    order = np.argsort(owner, kind="stable")
    rows = (hashes[order] % np.uint64(TABLE_ROWS)).astype(np.int32)
    return Vocabulary((words.hashes[where] % np.uint64(TABLE_ROWS)).astype(np.int32), rows, np.bincount(owner, minlength=len(where)))


def new_parameters(rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Random weights; word vectors start at zero, so unseen words say nothing."""
    made = {"words": np.zeros((TABLE_ROWS, INPUTS)), "grams": rng.normal(0, 0.1, (TABLE_ROWS, INPUTS)), "bias": np.zeros(1)}
    for side in ("forward", "backward"):
        for gate in GATES:
            made[f"{side}_{gate}_in"] = rng.normal(0, INPUTS**-0.5, (INPUTS, HIDDEN))
            made[f"{side}_{gate}_state"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, HIDDEN))
            made[f"{side}_{gate}_bias"] = np.zeros(HIDDEN)
        # First column: attention. Second column: the logit.
        made[f"{side}_out"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 2))
    return {name: value.astype(np.float32) for name, value in made.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _inputs(p: dict[str, np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    firsts = np.cumsum(vocabulary.counts) - vocabulary.counts
    spelling = np.add.reduceat(p["grams"][vocabulary.grams], firsts, axis=0) / vocabulary.counts[:, None]
    return p["words"][vocabulary.words] + spelling.astype(np.float32)


def window_logits(p: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray) -> np.ndarray:
    """Logit of each row of ``windows``, which holds indexes into ``vocabulary``, and -1 after its last word."""
    inputs = _inputs(p, vocabulary)
    tables = {
        (side, gate): np.vstack([inputs @ p[f"{side}_{gate}_in"] + p[f"{side}_{gate}_bias"], np.zeros((1, HIDDEN), np.float32)])
        for side in ("forward", "backward")
        for gate in GATES
    }
    logits = np.zeros(len(windows), np.float32)
    lengths = (windows >= 0).sum(axis=1)
    order = np.argsort(lengths, kind="stable")
    for at in range(0, len(order), BATCH_WINDOWS):
        chosen = order[at : at + BATCH_WINDOWS]
        steps = int(lengths[chosen].max())
        words = np.ascontiguousarray(windows[chosen, :steps].T)
        places = np.zeros((steps, len(chosen), 2), np.float32)
        for side in ("forward", "backward"):
            state = np.zeros((len(chosen), HIDDEN), np.float32)
            for step in range(steps) if side == "forward" else range(steps - 1, -1, -1):
                now = words[step]
                reset = _sigmoid(tables[side, "reset"][now] + state @ p[f"{side}_reset_state"])
                update = _sigmoid(tables[side, "update"][now] + state @ p[f"{side}_update_state"])
                reset *= state @ p[f"{side}_new_state"]
                reset += tables[side, "new"][now]
                new = np.tanh(reset, out=reset)
                state -= new
                state *= update
                state += new
                if side == "backward" and now.min() < 0:
                    state[now < 0] = 0
                places[step] += state @ p[f"{side}_out"]
        weight = np.where(words >= 0, places[:, :, 0], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        logits[chosen] = (weight * places[:, :, 1]).sum(axis=0) / weight.sum(axis=0) + p["bias"]
    return logits


def _summed(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``values`` of each row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], axis=1).astype(np.float32)


def gradients(
    p: dict[str, np.ndarray], vocabulary: Vocabulary, windows: np.ndarray, labels: np.ndarray, keep_word: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean logistic loss of full windows and its gradient, by backpropagation through time.

    ``keep_word`` is 0 where a word's own vector is left out, so that spelling is learned too.
    """
    used, index = np.unique(windows, return_inverse=True)
    index = index.reshape(windows.shape).T
    firsts = (np.cumsum(vocabulary.counts) - vocabulary.counts)[used]
    counts = vocabulary.counts[used]
    gram_owner = np.repeat(np.arange(len(used)), counts)
    grams = vocabulary.grams[np.arange(len(gram_owner)) + np.repeat(firsts - np.cumsum(counts) + counts, counts)]
    part = Vocabulary(vocabulary.words[used], grams, counts)
    keep = keep_word[used][:, None].astype(np.float32)
    inputs = _inputs(p, part) - (1 - keep) * p["words"][part.words]
    steps, many = index.shape
    places = np.zeros((steps, many, 2), np.float32)
    kept: dict[str, list[tuple]] = {}
    for side in ("forward", "backward"):
        state, kept[side] = np.zeros((many, HIDDEN), np.float32), []
        fed = {gate: inputs @ p[f"{side}_{gate}_in"] + p[f"{side}_{gate}_bias"] for gate in GATES}
        for step in range(steps) if side == "forward" else range(steps - 1, -1, -1):
            now = index[step]
            reset = _sigmoid(fed["reset"][now] + state @ p[f"{side}_reset_state"])
            update = _sigmoid(fed["update"][now] + state @ p[f"{side}_update_state"])
            inner = state @ p[f"{side}_new_state"]
            new = np.tanh(fed["new"][now] + reset * inner)
            before, state = state, new + update * (state - new)
            kept[side].append((step, before, reset, update, inner, new, state))
            places[step] += state @ p[f"{side}_out"]
    weight = np.exp(places[:, :, 0] - places[:, :, 0].max(axis=0))
    weight /= weight.sum(axis=0)
    logits = (weight * places[:, :, 1]).sum(axis=0) + p["bias"]
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    slope = ((1 / (1 + np.exp(-logits)) - labels) / many).astype(np.float32)
    grads = {"bias": slope.sum(keepdims=True)}
    d_places = np.stack([slope * weight * (places[:, :, 1] - logits + p["bias"]), slope * weight], axis=2).astype(np.float32)
    d_inputs = np.zeros_like(inputs)
    for side in ("forward", "backward"):
        out, carry = p[f"{side}_out"], np.zeros((many, HIDDEN), np.float32)
        grads[f"{side}_out"] = sum(state.T @ d_places[step] for step, *_, state in kept[side])
        fed = {gate: np.zeros((steps, many, HIDDEN), np.float32) for gate in GATES}
        state_grads = {gate: np.zeros((HIDDEN, HIDDEN), np.float32) for gate in GATES}
        for step, before, reset, update, inner, new, _ in reversed(kept[side]):
            d_state = carry + d_places[step] @ out.T
            d_new = d_state * (1 - update) * (1 - new**2)
            d_update = d_state * (before - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            carry = d_state * update
            for gate, d_gate, d_product in (("new", d_new, d_new * reset), ("update", d_update, d_update), ("reset", d_reset, d_reset)):
                fed[gate][step] = d_gate
                state_grads[gate] += before.T @ d_product
                carry = carry + d_product @ p[f"{side}_{gate}_state"].T
        for gate in GATES:
            d_fed = _summed(index.ravel(), fed[gate].reshape(-1, HIDDEN), len(used))
            grads[f"{side}_{gate}_state"] = state_grads[gate]
            grads[f"{side}_{gate}_in"] = inputs.T @ d_fed
            grads[f"{side}_{gate}_bias"] = d_fed.sum(axis=0)
            d_inputs += d_fed @ p[f"{side}_{gate}_in"].T
    grads["words"] = _summed(part.words, d_inputs * keep, TABLE_ROWS)
    grads["grams"] = _summed(grams, (d_inputs / counts[:, None])[gram_owner], TABLE_ROWS)
    return loss, grads


def train(
    vocabulary: Vocabulary, windows: np.ndarray, labels: np.ndarray, epochs: int, batch: int, rate: float = 0.01, seed: int = 7
) -> dict[str, np.ndarray]:
    """Parameters fitted to full ``windows`` by Adam, with a falling rate."""
    rng = np.random.default_rng(seed)
    p = new_parameters(rng)
    mean = {name: np.zeros_like(value) for name, value in p.items()}
    square = {name: np.zeros_like(value) for name, value in p.items()}
    step, steps = 0, epochs * -(-len(windows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            keep = rng.random(len(vocabulary.words)) < 0.5
            _, grads = gradients(p, vocabulary, windows[chosen], labels[chosen], keep)
            step += 1
            size = rate * min(1.0, 2 * (1 - (step - 1) / steps)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, grad in grads.items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad**2 - square[name])
                p[name] -= (size * mean[name] / (np.sqrt(square[name]) + 1e-7)).astype(np.float32)
    return p
