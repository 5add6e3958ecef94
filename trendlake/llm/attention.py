"""A small causal self-attention model over subword ids, trained and applied in numpy.

The next subword is drawn from a mixture: topics, each with one distribution over ids that
start a word and one over ids that go on with it, and the end of the text. Those distributions
are corpus counts. Attention over the ids so far sets the mixture's weights. Words that the corpus
holds may also be drawn whole, by the same mixture of topics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 64
#: Ids at the start of a window that only serve as context.
OVERLAP = 16
_HEAD, _HIDDEN = 8, 32
#: So few that what is computed for them stays in a core's cache.
_WINDOWS_AT_ONCE = 16


@dataclass
class Tables:
    """Per subword id: features for attention, its chance in each topic, and its kind.

    ``kind`` is 0 for ids that start a word, 1 for ids that continue one, 2 for the end.
    """

    features: np.ndarray
    chance: np.ndarray
    kind: np.ndarray


def make_tables(counts: np.ndarray, follows: np.ndarray, starts_word: np.ndarray, end_id: int) -> Tables:
    """Tables from corpus counts: ``counts`` by topic and id, ``follows`` by id and whether a continuing id follows."""
    kind = np.where(starts_word, 0, 1)
    kind[end_id] = 2
    topics = len(counts)
    chance = np.zeros((len(kind), topics))
    for k in (0, 1):
        own = kind == k
        n = counts[:, own].astype(float)
        overall = (n.sum(0) + 0.1) / (n.sum() + 0.1 * own.sum())
        chance[own] = ((n + 2000 * overall) / (n.sum(1, keepdims=True) + 2000)).T
    chance[end_id] = 1.0
    mean = chance.mean(1, keepdims=True)
    ratio = np.clip(np.log(chance / mean), -4, 4)
    goes_on = (follows[:, 1] + 0.5) / (follows.sum(1) + 1.0)
    odds = np.log(goes_on / (1 - goes_on))
    features = np.column_stack([ratio, odds / 2, kind == 0, kind == 2])
    return Tables(features.astype(np.float32), chance.astype(np.float32), kind)


def start_weights(tables: Tables, seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    f, topics = tables.features.shape[1], tables.chance.shape[1]
    shapes = {"q": (f, _HEAD), "k": (f, _HEAD), "v": (f, _HIDDEN), "own": (f, _HIDDEN), "out": (_HIDDEN, 2 * topics + 1)}
    made = {n: rng.normal(0, s[0] ** -0.5, s) for n, s in shapes.items()}
    made |= {"distance": np.zeros(WINDOW), "own0": np.zeros(_HIDDEN), "out0": np.zeros(2 * topics + 1)}
    return {n: w.astype(np.float32) for n, w in made.items()}


# Steps back to each place of a window (rows) from each scored place (columns).
_BACK = np.subtract.outer(np.arange(OVERLAP, WINDOW), np.arange(WINDOW)).T.copy()
_STEPS = np.maximum(_BACK, 0)
_BOUND = np.float32(40.0)
# The most that a match of two places may count; those not yet seen don't count.
_BOUNDS = np.where(_BACK >= 0, _BOUND, np.float32(-np.inf))


def mixed_chances(tables: Tables) -> np.ndarray:
    """Each id's chance under every part of the mixture: topics that start a word, topics that go on with it, the end."""
    topics = tables.chance.shape[1]
    out = np.zeros((len(tables.kind), 2 * topics + 1), np.float32)
    for part, columns in enumerate((slice(0, topics), slice(topics, -1))):
        out[tables.kind == part, columns] = tables.chance[tables.kind == part]
    out[tables.kind == 2, -1] = 1
    return out


def _with_one(values: np.ndarray) -> np.ndarray:
    """The features of each id and a constant 1, which carries offsets and sums through products.

    The last row is for id -1, where a window holds nothing. It is all 0 and so adds nothing to any sum.
    """
    return np.pad(np.column_stack([values, np.ones(len(values), np.float32)]), ((0, 1), (0, 0)))


def _column_sums(values: np.ndarray) -> np.ndarray:
    # A product is faster than a sum over few rows.
    return np.ones((1, len(values)), np.float32) @ values


def _by_window(values: np.ndarray) -> np.ndarray:
    """Rows of values for the scored places of all windows, as one matrix per window."""
    return values.reshape(len(values), -1, WINDOW - OVERLAP).transpose(1, 0, 2)


def _products(w: dict) -> tuple[np.ndarray, ...]:
    """What windows are multiplied with: matches of features, distances, the hidden places' inputs, and the mixture's.

    Last, whether the mixture's exponents may pass the bound; hidden places are between -1 and 1.
    """
    one = ((0, 1), (0, 0))
    match = np.pad(w["k"] @ w["q"].T, ((0, 1), (0, 1)))
    to_hidden = np.vstack([w["own"], w["own0"], np.pad(w["v"], one)]).T.copy()
    unbounded = (np.abs(w["out"]).sum(0) + np.abs(w["out0"])).max() > _BOUND
    return match, w["distance"][_STEPS], to_hidden, w["out"].T.copy(), w["out0"][:, None], unbounded


def _forward(products: tuple[np.ndarray, ...], features: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attend over windows of ids (-1: nothing there); every step, and last the mixture for the places after the overlap.

    Queries, keys and values are linear in few features, so places are weighted and summed as
    features, and only the sums are turned into values. Scored places are columns, as long rows
    are added, divided and multiplied fastest.
    """
    match, distance, to_hidden, to_gate, offset, unbounded = products
    x = features.take(seen, 0, mode="wrap")
    turned = np.ascontiguousarray(x.transpose(0, 2, 1))
    n, f, _ = turned.shape
    # Each place's own features, and below them those that it finds.
    inputs = np.empty((2 * f, n * (WINDOW - OVERLAP)), np.float32)
    own, found = inputs[:f], inputs[f:]
    _by_window(own)[:] = turned[:, :, OVERLAP:]
    scores = x @ _by_window(match @ own)
    scores += distance
    # Bounded scores need no shift before exp.
    np.minimum(scores, _BOUNDS, out=scores)
    np.exp(scores, out=scores)
    np.matmul(turned, scores, out=_by_window(found))
    total = np.maximum(found[-1], np.float32(1e-30))
    found /= total
    hidden = to_hidden @ inputs
    np.tanh(hidden, out=hidden)
    gate = to_gate @ hidden
    gate += offset
    if unbounded:
        np.clip(gate, -_BOUND, _BOUND, out=gate)
    np.exp(gate, out=gate)
    gate /= _column_sums(gate)
    return x, turned, inputs, scores, total, hidden, gate


def _slopes(
    products: tuple[np.ndarray, ...], features: np.ndarray, chances: np.ndarray, seen: np.ndarray, following: np.ndarray
) -> list[np.ndarray]:
    """How the loss, summed over all scored places of the windows, changes with each of the first five products."""
    x, turned, inputs, scores, total, hidden, gate = _forward(products, features, seen)
    f = x.shape[-1]
    own, found = inputs[:f], inputs[f:]
    # How much each part of the mixture had to do with the id that followed.
    blame = chances.take(following.ravel(), 0, mode="clip").T.copy()
    blame *= gate
    blame /= np.maximum(_column_sums(blame), np.float32(1e-30))
    d_gate = np.subtract(gate, blame, out=blame)
    if following.min() < 0:
        d_gate *= following.ravel() >= 0
    d_hidden = products[3].T @ d_gate
    d_out = d_gate @ hidden.T
    hidden *= hidden
    d_hidden *= np.subtract(np.float32(1), hidden, out=hidden)
    d_found = products[2][:, f:].T @ d_hidden
    d_found /= total
    d_found[-1] = -np.einsum("ij,ij->j", d_found, found)
    d_scores = x @ _by_window(d_found)
    d_scores *= scores
    np.matmul(turned, d_scores, out=_by_window(d_found))
    return [d_found @ own.T, d_scores.sum(0), d_hidden @ inputs.T, d_out, d_gate.sum(1)]


def train(tables: Tables, seen: np.ndarray, following: np.ndarray, steps: int = 500, batch: int = 48, seed: int = 7) -> dict:
    """Fit new attention weights to random batches of windows of ids and the ids that follow."""
    rng = np.random.default_rng(seed)

    def drawn() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for step in range(1, steps + 1):
            at = rng.integers(0, len(seen), batch)
            yield seen[at], following[at], 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))

    return fit(tables, start_weights(tables, seed), drawn())


def fit(tables: Tables, weights: dict, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> dict:
    """Go on fitting weights, with Adam, to batches of windows, the ids that follow, and a learning rate."""
    values = np.concatenate([a.ravel() for a in weights.values()])
    cuts = np.cumsum([a.size for a in weights.values()])[:-1]
    # Parts of one array, so that all weights move at once.
    w = {name: part.reshape(a.shape) for (name, a), part in zip(weights.items(), np.split(values, cuts), strict=True)}
    first, second = np.zeros_like(values), np.zeros_like(values)
    features, chances = _with_one(tables.features), mixed_chances(tables)
    for step, (seen, following, rate) in enumerate(batches, 1):
        products, sums = _products(w), None
        for at in range(0, len(seen), _WINDOWS_AT_ONCE):
            some = slice(at, at + _WINDOWS_AT_ONCE)
            more = _slopes(products, features, chances, seen[some], following[some])
            sums = more if sums is None else [np.add(a, b, out=a) for a, b in zip(sums, more, strict=True)]
        match, distance, to_hidden, to_gate, offset = sums
        match, f = match[:-1, :-1], len(match)
        slopes = {
            "q": match.T @ w["k"],
            "k": match @ w["q"],
            "v": to_hidden.T[f:-1],
            "own": to_hidden.T[: f - 1],
            "out": to_gate.T,
            "distance": np.bincount(_STEPS.ravel(), (distance * (_BACK >= 0)).ravel(), WINDOW),
            "own0": to_hidden.T[f - 1],
            "out0": offset,
        }
        slope = np.concatenate([slopes[name].ravel() for name in w], dtype=np.float32, casting="same_kind")
        slope /= np.float32(max(1, np.count_nonzero(following >= 0)))
        first += np.float32(0.1) * (slope - first)
        second += np.float32(0.01) * (slope * slope - second)
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


def windows(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over one text, and the id that follows each place (-1: scored elsewhere).

    A text begins after an end id. Every id follows in exactly one window.
    """
    step = WINDOW - OVERLAP
    count = -(-len(ids) // step)
    seen = np.full(count * step + OVERLAP, -1, np.int32)
    seen[OVERLAP] = end_id
    seen[OVERLAP + 1 : OVERLAP + len(ids)] = ids[:-1]
    next_ids = np.full(len(seen), -1, np.int32)
    next_ids[OVERLAP : OVERLAP + len(ids)] = ids
    at = np.arange(count)[:, None] * step + np.arange(WINDOW)
    return seen[at], next_ids[at[:, OVERLAP:]]


def next_chances(w: dict, tables: Tables, texts: list[np.ndarray], end_id: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For every id of the texts, in order: its chance, that of any continuing id, and the topics' weights.

    The topics' weights are those for an id that starts a word; they sum to the chance of one. They come
    in runs of a few hundred ids, so memory does not follow the length of a text.
    """
    topics, features, chances = tables.chance.shape[1], _with_one(tables.features), mixed_chances(tables)
    products = _products(w)
    made = [windows(ids, end_id) for ids in texts]
    seen, following = (np.concatenate([m[i] for m in made]) for i in (0, 1))
    for at in range(0, len(seen), _WINDOWS_AT_ONCE):
        f = following[at : at + _WINDOWS_AT_ONCE].ravel()
        gate = _forward(products, features, seen[at : at + _WINDOWS_AT_ONCE])[-1]
        goes_on, own = _column_sums(gate[topics:-1])[0], gate.T.copy()
        chance = np.einsum("ij,ij->i", own, chances.take(f, 0, mode="clip"))
        if f.min() < 0:
            chance, goes_on, own = chance[f >= 0], goes_on[f >= 0], own[f >= 0]
        yield chance, goes_on, own[:, :topics]


def log10_words(
    chance: np.ndarray, goes_on: np.ndarray, first: np.ndarray, whole: np.ndarray, spelled: float
) -> np.ndarray:
    """The log10 chance of each word: drawn whole, or else spelled in subwords.

    ``first`` holds each word's first id position, ``whole`` its chance of being drawn whole and
    ``spelled`` the share of words that are spelled. A spelled word starts where one may start
    and ends where it isn't continued, so that the chances of all words sum to at most 1.
    """
    logs = np.log(np.maximum(chance, 1e-30).astype(float))
    stops = np.log(np.maximum(1 - goes_on, 1e-12).astype(float))
    by_subwords = np.add.reduceat(logs, first) - stops[first]
    by_subwords[:-1] += stops[first[1:]]
    return np.log10((1 - spelled) * whole + spelled * np.exp(np.minimum(by_subwords, 0)) + 1e-300)
