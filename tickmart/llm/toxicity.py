"""Toxicity scores from a small convolutional network over hashed word vectors.

A word's vector joins rows of three hashed tables: two by the whole word under
different hashes, so that a clash in one does not mislead, and one by its first
letters, which inflected forms share.  Filters of width one to three slide over
the words, their maxima over the text feed one logistic unit, and all of it is
trained in numpy by backpropagation.  A threshold per language, chosen on the
training texts, becomes a score of one half.  The language is guessed from the
text itself.

Every labelled text takes part.  Word counts and thresholds come from sums over
all of them; the gradient descent runs on groups of texts side by side, from the
same start, and the mean of the groups' changes gives the network.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmart.llm import words
from tickmart.session import fresh_folder
from tickmart.sources.storage import written

TABLE_BITS = 17
STEM_BYTES = 5
VECTOR = 3
WIDTHS = (1, 2, 3)
FILTERS = 4
LANGUAGE_BITS = 14
#: Texts that one task trains on, about; more texts make more groups.
GROUP_TEXTS = 10_000
#: Steps between whole logits when thresholds are chosen.
LOGIT_STEPS = 1000
#: Batches of the gradient descent at least, and texts in each.
STEPS, BATCH = 400, 64
#: Marks of the bitmap that finds labelled documents: for each label, and at most (64 MB).
LABEL_MARKS, MOST_MARKS = 16, 1 << 29


@dataclass
class Network:
    """Weights and per-language thresholds, a few megabytes whatever the corpus size."""

    tables: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)
    bias: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    dense: np.ndarray = field(default_factory=lambda: np.zeros(len(WIDTHS) * FILTERS, np.float32))
    offset: float = 0.0
    prior: float = 0.5
    languages: np.ndarray | None = None
    thresholds: np.ndarray | None = None


def _word_ids(block: words.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word, two empty places before each text, and where each text begins."""
    h = block.hashes()
    stems = block.hashes(ends=np.minimum(block.ends, block.starts + STEM_BYTES))
    size = np.uint64((1 << TABLE_BITS) - 1)
    ids = np.stack([h & size, (h >> np.uint64(TABLE_BITS)) & size, stems & size]).astype(np.int32) + 1
    counts = np.diff(block.first_word)
    at = np.arange(len(h)) + 2 * np.repeat(np.arange(1, len(counts) + 1), counts)
    padded = np.zeros((3, len(h) + 2 * len(counts)), np.int32)
    padded[:, at] = ids
    return padded, block.first_word[:-1] + 2 * np.arange(len(counts)), (h >> np.uint64(40)) & np.uint64((1 << LANGUAGE_BITS) - 1)


def _vectors(net: Network, ids: np.ndarray) -> np.ndarray:
    out = np.concatenate([net.tables[k][ids[k]] for k in range(3)], axis=1)
    return np.concatenate([out, np.zeros((2, out.shape[1]), np.float32)])


def _convolve(net: Network, x: np.ndarray) -> np.ndarray:
    n = len(x) - 2
    out = [sum(x[j : j + n] @ w[j] for j in range(width)) for width, w in zip(WIDTHS, net.filters)]
    return np.concatenate(out, axis=1)


def _logits(net: Network, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    pooled = np.maximum.reduceat(_convolve(net, _vectors(net, ids)), starts, axis=0)
    return np.maximum(pooled + net.bias, 0) @ net.dense + net.offset


def _language(net: Network, first_word: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """The likeliest language of each text by its words; the first one if there are none."""
    sums = np.concatenate([np.zeros((1, net.languages.shape[1])), np.cumsum(net.languages[buckets.astype(np.int64)], axis=0, dtype=np.float64)])
    return np.argmax(sums[first_word[1:]] - sums[first_word[:-1]], axis=1)


def scores(net: Network, texts: list[str | None]) -> np.ndarray:
    """A score from 0 to 1 for each text, one half at its language's threshold."""
    out = np.zeros(len(texts))
    for first, stop, block in words.blocks(texts):
        ids, starts, buckets = _word_ids(block)
        out[first:stop] = _logits(net, ids, starts) - net.thresholds[_language(net, block.first_word, buckets)]
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _count(rows: pd.DataFrame, languages: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Texts of each label that hold each table row, and words of each language in each bucket.

    Every text holds row 0, so that row counts the texts.
    """
    size = (1 << TABLE_BITS) + 1
    found = np.zeros((2, 3, size))
    spoken = np.zeros((1 << LANGUAGE_BITS, len(languages)))
    toxic = rows.toxic.to_numpy()
    codes = pd.Categorical(rows.lang, categories=languages).codes.astype(np.int64)
    for a, b, block in words.blocks(rows.text.tolist()):
        ids, starts, buckets = _word_ids(block)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, ids.shape[1])))
        for table in range(3):
            seen = np.unique((owner << (TABLE_BITS + 1)) + ids[table])
            for label in (0, 1):
                found[label, table] += np.bincount(seen & ((1 << (TABLE_BITS + 1)) - 1), toxic[a:b][seen >> (TABLE_BITS + 1)] == label, size)
        language = np.repeat(codes[a:b], np.diff(block.first_word))
        np.add.at(spoken, (buckets.astype(np.int64)[language >= 0], language[language >= 0]), 1)
    return found, spoken


def _log_odds(found: np.ndarray, strength: float = 6.0) -> np.ndarray:
    """How much likelier a toxic text is to hold each table row, drawn to zero for rare rows."""
    share = max(found[1, 0] / found[:, 0].sum(), 1e-3)
    odds = np.log((found[1] + strength * share) / (found.sum(axis=0) + strength)) - np.log(share)
    odds[0] = 0
    return np.clip(odds / max(-np.log(share), 0.1) * 2.3, -1, 3).astype(np.float32)


def _start(found: np.ndarray, spoken: np.ndarray, seed: int = 7) -> Network:
    """The network before the gradient descent: word vectors start from each word's log odds of toxicity."""
    rng = np.random.default_rng(seed)
    net = Network(tables=rng.normal(0, 0.01, (3, (1 << TABLE_BITS) + 1, VECTOR)).astype(np.float32))
    net.tables[:, 0] = 0
    for w in WIDTHS:
        f = rng.normal(0, 0.05, (w, 3 * VECTOR, FILTERS)).astype(np.float32)
        f[:, ::VECTOR] += np.float32(1 / 3 / w)
        net.filters.append(f)
    net.dense[:] = 1 / len(net.dense)
    net.bias[:] = -0.5
    clean, toxic = found[:, 0, 0]
    net.prior = float(np.clip(toxic / max(clean + toxic, 1), 1e-3, 1 - 1e-3))
    net.offset = float(np.log(net.prior / (1 - net.prior)))
    net.languages = np.log((spoken + 0.1) / (spoken + 0.1).sum(axis=0)).astype(np.float32)
    net.thresholds = np.zeros(spoken.shape[1])
    if clean and toxic:
        for k in range(3):
            net.tables[k][:, 0] += _log_odds(found[:, k])
    return net


def _weights(net: Network) -> np.ndarray:
    """All trained weights in one row."""
    return np.concatenate([net.tables.ravel(), *(f.ravel() for f in net.filters), net.bias, net.dense, [net.offset]]).astype(np.float32)


def _with_weights(net: Network, weights: np.ndarray) -> Network:
    """``net`` with other trained weights."""
    shapes = [net.tables.shape, *(f.shape for f in net.filters), net.bias.shape, net.dense.shape, (1,)]
    rows = np.split(weights, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
    tables, *filters, bias, dense, offset = (row.reshape(shape).copy() for row, shape in zip(rows, shapes))
    return replace(net, tables=tables, filters=filters, bias=bias, dense=dense, offset=float(offset[0]))


def _descend(start: Network, rows: pd.DataFrame, steps: int, rate: float = 0.05, seed: int = 7) -> np.ndarray:
    """What gradient descent over all ``rows`` adds to each weight, and 1 for each weight that it changed."""
    rng = np.random.default_rng(seed)
    before = _weights(start)
    net = _with_weights(start, before)
    toxic = rows.toxic.to_numpy(np.float64)
    own_ids = []
    for _, _, block in words.blocks(rows.text.tolist()):
        ids, starts, _ = _word_ids(block)
        own_ids += np.split(ids, starts[1:], axis=1)
    weight = np.where(toxic == 1, 0.5 / net.prior, 0.5 / (1 - net.prior))
    steps = max(steps, -(-len(toxic) // BATCH))
    order = np.concatenate([rng.permutation(len(toxic)) for _ in range(-(-steps * BATCH // len(toxic)))])
    for step in range(steps):
        batch = order[step * BATCH : (step + 1) * BATCH]
        ids = np.concatenate([own_ids[i] for i in batch], axis=1)
        starts = np.cumsum([0, *(own_ids[i].shape[1] for i in batch[:-1])])
        _step(net, ids, starts, toxic[batch], weight[batch], rate / (1 + 4 * step / steps))
    change = _weights(net) - before
    return np.stack([change, change != 0]).astype(np.float32)


def _moved(start: Network, changes: np.ndarray) -> Network:
    """``start`` with each weight moved by the mean change of the groups that changed it."""
    return _with_weights(start, _weights(start) + changes[0] / np.maximum(changes[1], 1))


def _by_logit(net: Network, rows: pd.DataFrame) -> pd.DataFrame:
    """Texts of each label by guessed language and rounded logit."""
    toxic, parts = rows.toxic.to_numpy(), []
    for a, b, block in words.blocks(rows.text.tolist()):
        ids, starts, buckets = _word_ids(block)
        logits = np.rint(np.clip(_logits(net, ids, starts), -30, 30) * LOGIT_STEPS).astype(np.int64)
        guess = _language(net, block.first_word, buckets)
        parts.append(pd.DataFrame({"language": guess, "logit": logits, "toxic": toxic[a:b] == 1, "clean": toxic[a:b] == 0}))
    found = pd.concat(parts) if parts else pd.DataFrame({"language": [], "logit": [], "toxic": [], "clean": []})
    return found.astype("int64").groupby(["language", "logit"], as_index=False).sum()


def _choose_thresholds(net: Network, found: pd.DataFrame) -> None:
    """Set each language's threshold from its own texts, or from all if those have one label only."""
    net.thresholds[:] = _threshold(found)
    for k, own in found.groupby("language"):
        if own.toxic.any() and own.clean.any():
            net.thresholds[int(k)] = _threshold(own)


def _threshold(found: pd.DataFrame) -> float:
    """The middle of the gap between neighbouring logits that gives the fewest errors."""
    counts = found.groupby("logit")[["toxic", "clean"]].sum().sort_index()
    ordered, toxic, clean = counts.index.to_numpy() / LOGIT_STEPS, counts.toxic.to_numpy(), counts.clean.to_numpy()
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[ordered[0] - 1], (ordered[1:] + ordered[:-1]) / 2, [ordered[-1] + 1]])
    gaps = np.concatenate([[0], np.diff(ordered), [0]])
    return float(edges[best[np.argmax(gaps[best])]])


def fit(rows: pd.DataFrame, steps: int = STEPS) -> Network:
    """Train on one group of rows of ``text``, ``toxic`` (0 or 1) and ``lang``.

    Without both labels the network scores every text by the share of the label it saw.
    """
    net = _start(*_count(rows, sorted(rows.lang.dropna().unique()) or ["und"]))
    if rows.toxic.nunique() == 2:
        net = _moved(net, _descend(net, rows, steps))
        _choose_thresholds(net, _by_logit(net, rows))
    return net


def _step(net: Network, ids: np.ndarray, starts: np.ndarray, toxic: np.ndarray, weight: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the windows that gave a maximum take part."""
    x = _vectors(net, ids)
    z = _convolve(net, x)
    pooled = np.maximum.reduceat(z, starts, axis=0)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(z))))
    position = np.where(z == pooled[owner], np.arange(len(z))[:, None], len(z))
    best = np.minimum.reduceat(position, starts, axis=0)
    active = np.maximum(pooled + net.bias, 0)
    p = 1 / (1 + np.exp(-np.clip(active @ net.dense + net.offset, -30, 30)))
    error = ((p - toxic) * weight / len(toxic)).astype(np.float32)
    back = error[:, None] * net.dense * (active > 0)
    net.dense -= rate * (error @ active)
    net.offset -= rate * float(error.sum())
    net.bias -= rate * back.sum(axis=0)
    for k, width in enumerate(WIDTHS):
        own, gradient = best[:, k * FILTERS : (k + 1) * FILTERS], back[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(width):
            seen = x[own + j]
            to_words = gradient[:, :, None] * net.filters[k][j].T[None]
            net.filters[k][j] -= rate * np.einsum("dfe,df->ef", seen, gradient)
            places = np.minimum(own + j, ids.shape[1] - 1).ravel()
            for t in range(3):
                np.add.at(net.tables[t], ids[t][places], -rate * 10 * to_words[..., t * VECTOR : (t + 1) * VECTOR].reshape(-1, VECTOR))
    net.tables[:, 0] = 0


def _sum(parts: DataFrame, dtype: type) -> np.ndarray | float:
    """The sum of arrays held as bytes, added up on the executors; 0 if there are none."""
    return parts.rdd.map(lambda row: np.frombuffer(row[0], dtype)).treeAggregate(0.0, np.add, np.add)


def _likely_labelled(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """All documents that ``labelled`` holds, and the few others whose ids share a mark with one.

    A bitmap of hashed ids is small enough for every task, however long the texts are.
    """
    marks = min(LABEL_MARKS * max(labelled.count(), 1), MOST_MARKS)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast(documents.schema["doc_id"].dataType)), F.lit(marks))
    group, bit = F.bitmap_bucket_number(place).alias("mark_group"), F.bitmap_bit_position(place)
    marked = labelled.select(group, bit.alias("bit")).groupBy("mark_group").agg(F.bitmap_construct_agg("bit").alias("marks"))
    rows = documents.select(F.struct("*").alias("row"), group, bit.alias("bit")).join(F.broadcast(marked), "mark_group")
    byte = F.ascii(F.decode(F.expr("substring(marks, int(bit div 8) + 1, 1)"), "ISO-8859-1"))
    return rows.where(F.getbit(byte, F.expr("int(bit % 8)")) == 1).select("row.*")


def train(documents: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> Network:
    """Fit a network on every labelled text with ``learn_from`` true."""
    spark = documents.sparkSession
    labelled = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if learn_from is not None:
        labelled = labelled.where(learn_from)
    texts = _likely_labelled(documents.where(F.col("text").isNotNull()).select("doc_id", "text", "lang"), labelled)
    # labels grow with the corpus, so they are never sent whole to every task
    texts = texts.join(labelled.hint("merge"), "doc_id")
    texts = written(texts, fresh_folder(spark, "labelled-texts"))
    languages = [r.lang for r in texts.select("lang").distinct().where("lang is not null").orderBy("lang").collect()] or ["und"]
    found_shape, spoken_shape = (2, 3, (1 << TABLE_BITS) + 1), (1 << LANGUAGE_BITS, len(languages))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for rows in batches:
            total += np.concatenate([part.ravel() for part in _count(rows, languages)])
        if np.ndim(total):
            yield pd.DataFrame({"counts": [total.tobytes()]})

    counts = _sum(texts.mapInPandas(count, "counts binary"), np.float64) + np.zeros(np.prod(found_shape) + np.prod(spoken_shape))
    found, spoken = np.split(counts, [np.prod(found_shape)])
    found = found.reshape(found_shape)
    net = _start(found, spoken.reshape(spoken_shape))
    if not found[:, 0, 0].all():
        return net
    start = spark.sparkContext.broadcast(net)

    def descend(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"], ignore_index=True)
        return pd.DataFrame({"changes": [_descend(start.value, rows, STEPS).tobytes()]})

    groups = -(-int(found[:, 0, 0].sum()) // GROUP_TEXTS)
    grouped = texts.groupBy(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("part"))
    net = _moved(net, _sum(grouped.applyInPandas(descend, "changes binary"), np.float32).reshape(2, -1))
    trained = spark.sparkContext.broadcast(net)

    def by_logit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield _by_logit(trained.value, rows)

    logits = texts.mapInPandas(by_logit, "language bigint, logit bigint, toxic bigint, clean bigint")
    # at most one row for each language and rounded logit, however many texts there are
    _choose_thresholds(net, logits.groupBy("language", "logit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas())
    return net


def with_scores(documents: DataFrame, net: Network) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document.

    Null, empty and wordless texts get the score of a text without signs of
    toxicity.  All other columns pass through; an existing ``toxicity`` column
    is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(shared.value, texts.tolist()))

    return documents.withColumn("toxicity", score("text"))
