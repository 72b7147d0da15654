"""Text helpers, trees and the attention model against plain recomputation."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.llm.attention import BLOCK, Attention, windows
from adfunnel.llm.boosting import fit_isotonic, fit_trees
from adfunnel.llm.texts import KeyTable, Powers, Tally, releasing, slices, word_hashes


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="aAbÉ \t\n\x0b\x1f\xa0", max_size=60))
def test_word_hashes_follow_the_word_rule(text):
    powers = Powers()
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lower = ["".join(c.lower() if c.isascii() else c for c in word) for word in words]
    assert word_hashes(text, powers).tolist() == [int(word_hashes(word, powers)[0]) for word in lower]
    assert len(set(lower)) == len(set(word_hashes(text, powers).tolist()))


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(-3, 40) | st.integers(-2 ** 63, 2 ** 63 - 1), max_size=60), st.lists(st.integers(-3, 40), max_size=40))
def test_key_table_equals_a_dict(keys, others):
    known = {key: number for number, key in enumerate(sorted(keys), 1) if key != KeyTable.FREE}
    table = KeyTable(np.array(sorted(keys), np.int64), np.array([known.get(key, 0) for key in sorted(keys)], float))
    asked = [*keys, *others]
    numbers, found = table.find(np.array(asked, np.int64))
    assert numbers.tolist() == [known.get(key, 0) for key in asked]
    assert found.tolist() == [key in known for key in asked]


def test_trees_learn_an_interaction_and_isotonic_never_falls():
    x = np.random.default_rng(1).random((2000, 3))
    y = (x[:, 0] > 0.5) & (x[:, 1] > 0.5)
    p = fit_trees(x[:1000], y[:1000]).probabilities(x[1000:])
    assert ((p > 0.5) == y[1000:]).mean() > 0.97
    calibrated = fit_isotonic(p, y[1000:])(np.linspace(0, 1, 50))
    assert (np.diff(calibrated) >= 0).all()
    assert np.allclose(fit_trees(np.zeros((0, 2)), np.zeros(0)).probabilities(np.ones((3, 2))), 0.5)


def test_windows_score_each_symbol_once_and_gradients_are_right():
    sequences = [np.arange(40, dtype=np.int32) % 5, np.array([3], np.int32)]
    x, y, counts, owner = windows(sequences, start=5)
    assert counts.sum() == 41 and np.bincount(owner[counts]).tolist() == [40, 1]
    assert (x[:, BLOCK + 1:][counts[:, 1:]] == y[:, :-1][counts[:, 1:]]).all()
    model, prior = Attention.new(6, 5, width=4, hidden=6), np.full((6, 5), -np.log(5), np.float32)
    model.weights["out"] += np.random.default_rng(2).normal(0, 0.3, model.weights["out"].shape).astype(np.float32)

    def loss():
        return -model.log_chances(x, y, prior)[counts].mean()

    slope = model._gradients(x, y, counts, prior)
    for name in ("query", "value", "up", "out"):
        at = np.unravel_index(np.abs(slope[name]).argmax(), slope[name].shape)
        step = np.float32(1e-2)
        model.weights[name][at] += step
        above = loss()
        model.weights[name][at] -= 2 * step
        below = loss()
        model.weights[name][at] += step
        assert abs((above - below) / (2 * step) - slope[name][at]) < 0.05 * abs(slope[name][at]) + 1e-3


def test_short_scoring_path_equals_the_trained_function():
    random = np.random.default_rng(3)
    x, y, _, _ = windows([random.integers(0, 9, 300).astype(np.int32)], start=9)
    model, prior = Attention.new(10, 6, width=4, hidden=6), np.log(random.dirichlet(np.ones(6), 10)).astype(np.float32)
    model.weights["out"] += random.normal(0, 1, model.weights["out"].shape).astype(np.float32)
    logits = model._forward(x)[-1] + prior[x[:, BLOCK:]]
    expected = logits - np.log(np.exp(logits).sum(-1, keepdims=True))
    got = model.log_chances(x, y % 6, prior)
    assert np.allclose(got, np.take_along_axis(expected, (y % 6)[..., None], -1)[..., 0], atol=1e-4)
    model.weights["out"] *= 1e6
    assert np.isfinite(model.log_chances(x, y % 6, prior)).all()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.integers(0, 12), max_size=9), max_size=9), st.integers(1, 12))
def test_tally_counts_every_key_whenever_it_hands_out(parts, most):
    tally, got = Tally(most), Counter()
    handed = [pair for part in parts for pair in tally.add(np.array(part, np.int64))] + list(tally.rest())
    for keys, counts in handed:
        got.update(dict(zip(keys.tolist(), counts.tolist())))
    assert got == Counter(key for part in parts for key in part)


def test_slices_hold_every_text_once():
    texts = ["a" * n for n in (0, 9, 1, 1, 1, 0, 30, 2)]
    assert [texts[part] for part in slices(texts, 5, 3)] == [texts[:2], texts[2:5], texts[5:7], texts[7:]]
    assert list(slices([], 5, 3)) == []


def _resident_mb() -> int:
    with open("/proc/self/status", encoding="ascii") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("RssAnon")) // 1024


def test_memory_of_a_finished_task_goes_back_to_the_system():
    kept = []

    def work(batches):
        for size in batches:
            held = [bytes(size) for _ in range(50_000)]
            kept.append(bytes(size))  # lies behind the others, so they leave a gap
            yield len(held)

    before = _resident_mb()
    assert list(releasing(work)(iter([4000]))) == [50_000]
    assert _resident_mb() - before < 50
