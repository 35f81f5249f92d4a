"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, gives every position a
probability for each language, and a document gets the mean over its positions.
Long texts are read in segments side by side, all of them, so memory stays
bounded.  Training runs in numpy by backpropagation through time.  Gates are
piecewise linear, which numpy evaluates several times faster than exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = 6
#: Bytes in a segment, and in those of the training.
SEGMENT, TRAINED_BYTES = 96, 48
SEGMENTS_AT_ONCE = 4096
#: Texts of each language used for training at most, chosen by hash.
TEXTS_PER_LANGUAGE = 1500
STEPS, BATCH = 400, 256


@dataclass
class Network:
    """Inputs of each byte and recurrent weights for both directions, and the output layer."""

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _read(net: Network, way: int, data: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States ``[time, unit, segment]`` after each byte of ``data[time, segment]``; the second way reads backwards."""
    h = np.zeros((UNITS, data.shape[1]), np.float32)
    out = np.empty((len(data), *h.shape), np.float32)
    x, u = (np.empty((3 * UNITS, data.shape[1]), np.float32) for _ in range(2))
    for t in range(len(data))[:: 1 - 2 * way]:
        np.take(net.inputs[way], data[t], axis=1, out=x, mode="clip")
        np.matmul(net.recurrent[way], h, out=u)
        gates = x[: 2 * UNITS] + u[: 2 * UNITS]
        np.clip(gates, 0, 1, out=gates)
        update, reset = gates[:UNITS], gates[UNITS:]
        new = reset * u[2 * UNITS :]
        new += x[2 * UNITS :]
        np.clip(new, -1, 1, out=new)
        if keep is not None:
            keep.append((t, h, update, reset, new, u[2 * UNITS :].copy()))
        h = h - new
        h *= update
        h += new
        out[t] = h
    return out


def _probabilities(net: Network, states: list[np.ndarray]) -> np.ndarray:
    """Probabilities ``[time, language, segment]``."""
    logits = np.matmul(net.output[0], states[0])
    logits += np.matmul(net.output[1], states[1])
    logits += net.bias[:, None]
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def fit(texts: list[str], languages: list[str], steps: int = STEPS, rate: float = 0.02, seed: int = 5) -> Network:
    """Train on random segments, with languages equally often; without texts every prediction is ``und``."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages)) or ["und"]
    shapes = [(2, 3 * UNITS, 256), (2, 3 * UNITS, UNITS), (2, len(names), UNITS), (len(names),)]
    params = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    params[0][:, : 2 * UNITS] += 0.5
    net = Network(names, *params)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    of = [[i for i, x in enumerate(languages) if x == name and len(data[i])] for name in names]
    of = [x for x in of if x]
    if len(of) < 2:
        return net
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = [own[rng.integers(len(own))] for own in (of[k % len(of)] for k in range(BATCH))]
        batch = np.zeros((TRAINED_BYTES, BATCH), np.uint8)
        for column, i in enumerate(chosen):
            start = rng.integers(max(1, len(data[i]) - TRAINED_BYTES // 2))
            part = data[i][start : start + TRAINED_BYTES]
            batch[: len(part), column] = part
        gold = np.eye(len(names), dtype=np.float32)[:, [names.index(languages[i]) for i in chosen]]
        kept: list[list] = [[], []]
        states = [_read(net, way, batch, kept[way]) for way in (0, 1)]
        error = (_probabilities(net, states) - gold) * (batch > 0)[:, None] / np.float32(batch.size)
        grads = [np.zeros_like(p) for p in params]
        grads[3][:] = error.sum(axis=(0, 2))
        for way in (0, 1):
            grads[2][way] = np.einsum("tlb,thb->lh", error, states[way])
            back = np.zeros((UNITS, BATCH), np.float32)
            from_output = np.matmul(net.output[way].T, error)
            to_inputs = np.empty((len(batch), 3 * UNITS, BATCH), np.float32)
            for t, h, update, reset, new, u in reversed(kept[way]):
                back = back + from_output[t]
                to_new = back * (1 - update) * (np.abs(new) < 1)
                to_update = back * (h - new) * ((update > 0) & (update < 1))
                to_reset = to_new * u * ((reset > 0) & (reset < 1))
                to_inputs[t] = np.concatenate([to_update, to_reset, to_new])
                through = np.concatenate([to_update, to_reset, to_new * reset])
                grads[1][way] += through @ h.T
                back = back * update + net.recurrent[way].T @ through
            for unit in range(3 * UNITS):
                grads[0][way, unit] = np.bincount(batch.ravel(), to_inputs[:, unit].ravel(), 256)
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def predict(net: Network, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each whole text and its mean probability; ``und`` without letters."""
    encoded = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    sizes = np.array([len(x) for x in encoded], np.int64)
    segments = -(-sizes // SEGMENT)
    sums = np.zeros((len(texts), len(net.languages)))
    owner = np.repeat(np.arange(len(texts)), segments)
    data = np.frombuffer(b"".join(x.ljust(n * SEGMENT, b"\0") for x, n in zip(encoded, segments.tolist())), np.uint8).reshape(-1, SEGMENT)
    for at in range(0, len(data), SEGMENTS_AT_ONCE):
        part = np.ascontiguousarray(data[at : at + SEGMENTS_AT_ONCE].T)
        p = _probabilities(net, [_read(net, way, part) for way in (0, 1)])
        p *= (part > 0)[:, None]
        np.add.at(sums, owner[at : at + SEGMENTS_AT_ONCE], p.sum(axis=0).T)
    sums /= np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
    best = sums.argmax(axis=1)
    lettered = np.array([isinstance(t, str) and any(map(str.isalpha, t)) for t in texts], bool)
    return [net.languages[b] if ok else "und" for b, ok in zip(best, lettered)], np.where(lettered, sums[np.arange(len(texts)), best], 0.0).clip(0, 1)


def train(documents: DataFrame, learn_from: Column | None = None, limit: int = TEXTS_PER_LANGUAGE) -> Network:
    """Fit a network on at most ``limit`` texts of each language among those with ``learn_from`` true."""
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if learn_from is not None:
        rows = rows.where(learn_from)
    names = [r.lang for r in rows.select("lang").distinct().orderBy("lang").collect()]
    texts, languages = [], []
    for name in names:
        chosen = rows.where(F.col("lang") == name).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        found = rows.where(F.col("lang") == name).join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text").toPandas()
        texts += found.sort_values(["doc_id", "text"]).text.tolist()
        languages += [name] * len(found)
    return fit(texts, languages)


def with_language(documents: DataFrame, net: Network) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1), from the whole text alone.

    Null, empty and letterless texts are ``und`` with a score of 0.  Other
    columns pass through; existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("struct<lang_pred:string,lang_score:double>")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = predict(shared.value, texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "lang_score": scores})

    kept = documents.drop("lang_pred", "lang_score")
    return kept.select(F.struct("*").alias("row"), guess("text").alias("guess")).select("row.*", "guess.*")
