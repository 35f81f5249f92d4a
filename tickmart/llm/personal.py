"""Personal data in text: fixed patterns first, then what a trained tagger adds.

The patterns find e-mail addresses, IP addresses, card numbers and phone
numbers in their standard forms.  A linear-chain conditional random field over
word shapes (counts of digits, letters and marks) then tags the tokens of the
text and finds forms that the patterns miss, such as phone numbers without a
country code.  It is trained in numpy on a small table of tagged sentences.

Decoding is exact but skips most of a text: where a word's own score for
"nothing" beats every other tag by more than any transition could return, the
best path must pass through "nothing", so the chain falls into short runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.llm import words

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9+][0-9 ().+-]*")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Sentences with tagged tokens, made up for training: (text, {token position: kind}).
TAGGED = [
    ("call me at (212) 555-0147 before noon", {3: "phone", 4: "phone"}),
    ("phone 415-555-0199 or write", {1: "phone"}),
    ("her number is +44 20 7946 0958 today", {3: "phone", 4: "phone", 5: "phone", 6: "phone"}),
    ("fax (030) 5550-1234 office hours 9 to 5", {1: "phone", 2: "phone"}),
    ("tel 555-867-5309 ask for Ann", {1: "phone"}),
    ("mail ann.lee@mail.example.org about it", {1: "email"}),
    ("contact bob_77@example.com now", {1: "email"}),
    ("send to <info@shop.example.net> please", {2: "email"}),
    ("the host 10.20.30.40 is down", {2: "ip"}),
    ("ping 192.168.0.17 again", {1: "ip"}),
    ("card 4111 1111 1111 1111 expires soon", {1: "card", 2: "card", 3: "card", 4: "card"}),
    ("paid with 5500005555555559 yesterday", {2: "card"}),
    ("the card 3782-8224-6310-0050 was lost", {2: "card"}),
    ("in 1999 there were 12 of them", {}),
    ("version 2.4.1 was released on 2021-03-04", {}),
    ("about 1,250,000 people and 3.5 percent", {}),
    ("order 48213 shipped in 3 parts", {}),
    ("we met in May and then again in June", {}),
    ("the quick brown fox, and (maybe) others.", {}),
    ("see page 12, section 4.2 for details", {}),
    ("it cost $19.99 at 10:30 on Monday", {}),
    ("well-known words stay - as they are", {}),
    ("prices rose 5% from 2019 to 2020", {}),
    ("License version 3, part 2.0 of 4", {}),
]


@dataclass
class Tagger:
    """Scores of every word shape and of neighbouring tags, and the shapes that are surely nothing."""

    emission: np.ndarray
    transition: np.ndarray
    certain: np.ndarray


_SHAPES = (5, 3, 2, 2, 4, 3)
_CLASSES = {"digit": "0123456789", "at": "@", "plus": "+", "dot": ".", "mark": "-()"}


def _shape_codes(block: words.Block) -> np.ndarray:
    """One number for each word's counts of digits, letters, @, +, dots and hyphens or brackets."""
    def count(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask[block.data], dtype=np.int64)])
        return sums[block.ends] - sums[block.starts]

    n = {k: count(np.isin(np.arange(256), [ord(c) for c in chars])) for k, chars in _CLASSES.items()}
    letters = count(np.array([i > 127 or chr(i).isalpha() for i in range(256)]))
    parts = [
        np.digitize(n["digit"], (1, 3, 6, 13)), np.digitize(letters, (1, 3)), np.minimum(n["at"], 1), np.minimum(n["plus"], 1),
        np.minimum(n["dot"], 3), np.minimum(n["mark"], 2),
    ]
    return np.ravel_multi_index(parts, _SHAPES)


def _features() -> np.ndarray:
    """One-hot features of every shape: each of its parts, and neighbouring parts together."""
    parts = np.stack(np.unravel_index(np.arange(np.prod(_SHAPES)), _SHAPES))
    columns = [np.eye(size)[p] for p, size in zip(parts, _SHAPES)]
    columns += [np.eye(a * b)[p * b + q] for p, q, a, b in zip(parts, parts[1:], _SHAPES, _SHAPES[1:])]
    columns += [np.eye(_SHAPES[0] * b)[parts[0] * b + q] for q, b in zip(parts[2:], _SHAPES[2:])]
    return np.concatenate(columns, axis=1)


def train(tagged: list[tuple[str, dict[int, str]]] = TAGGED, passes: int = 300, rate: float = 0.3, decay: float = 0.002) -> Tagger:
    """Maximise the likelihood of the tagged sentences by gradient ascent."""
    features, tags = _features(), len(KINDS) + 1
    weights, transition = np.zeros((features.shape[1], tags)), np.zeros((tags, tags))
    rows = []
    for text, kinds in tagged:
        codes = _shape_codes(next(words.blocks([text], words.SPACES, lower=False))[2])
        rows.append((codes, np.array([KINDS.index(kinds[i]) + 1 if i in kinds else 0 for i in range(len(codes))])))
    for _ in range(passes):
        to_weights, to_transition = -decay * len(rows) * weights, -decay * len(rows) * transition
        for codes, gold in rows:
            scores = features[codes] @ weights
            forward, backward = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(codes)):
                forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + transition, axis=0)
            for t in range(len(codes) - 2, -1, -1):
                backward[t] = np.logaddexp.reduce(transition + scores[t + 1] + backward[t + 1], axis=1)
            total = np.logaddexp.reduce(forward[-1])
            to_weights += features[codes].T @ (np.eye(tags)[gold] - np.exp(forward + backward - total))
            for t in range(1, len(codes)):
                to_transition -= np.exp(forward[t - 1][:, None] + transition + scores[t] + backward[t] - total)
                to_transition[gold[t - 1], gold[t]] += 1
        weights += rate / len(rows) * to_weights
        transition += rate / len(rows) * to_transition
    emission = features @ weights
    # a tag other than "nothing" could gain at most this much from both of its neighbours
    most = np.ptp(transition, axis=0).max() + np.ptp(transition, axis=1).max()
    return Tagger(emission, transition, emission[:, 0] - emission[:, 1:].max(axis=1) > most)


def _viterbi(tagger: Tagger, codes: np.ndarray) -> np.ndarray:
    """The best tags of runs of equal length, one run per row; both neighbours of a run are tagged as nothing."""
    score = tagger.emission[codes[:, 0]] + tagger.transition[0]
    back = []
    for t in range(1, codes.shape[1]):
        ways = score[:, :, None] + tagger.transition
        back.append(ways.argmax(axis=1))
        score = ways.max(axis=1) + tagger.emission[codes[:, t]]
    tags = np.empty(codes.shape, np.int64)
    tags[:, -1] = (score + tagger.transition[:, 0]).argmax(axis=1)
    for t in range(codes.shape[1] - 2, -1, -1):
        tags[:, t] = back[t][np.arange(len(codes)), tags[:, t + 1]]
    return tags


def _tagged_spans(tagger: Tagger, block: words.Block) -> dict[int, list[tuple[str, int, int]]]:
    """Tagged runs of each text as (kind, start, end) in code points."""
    codes = _shape_codes(block)
    open_words = np.flatnonzero(~tagger.certain[codes])
    if not len(open_words):
        return {}
    text = np.searchsorted(block.first_word, open_words, side="right") - 1
    breaks = np.flatnonzero((np.diff(open_words) > 1) | (np.diff(text) > 0)) + 1
    firsts, lengths = open_words[np.concatenate([[0], breaks])], np.diff(np.concatenate([[0], breaks, [len(open_words)]]))
    points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    found: dict[int, list[tuple[str, int, int]]] = {}
    for length in np.unique(lengths):
        runs = firsts[lengths == length]
        tags = _viterbi(tagger, codes[runs[:, None] + np.arange(length)])
        for row in np.flatnonzero(tags.any(axis=1)):
            edges = np.flatnonzero(np.diff(tags[row], prepend=-1, append=-1))
            own = int(np.searchsorted(block.first_word, runs[row], side="right") - 1)
            base = points[block.text_starts[own]]
            for a, b in zip(edges, edges[1:]):
                if tags[row, a]:
                    span = KINDS[tags[row, a] - 1], int(points[block.starts[runs[row] + a]] - base), int(points[block.ends[runs[row] + b - 1]] - base)
                    found.setdefault(own, []).append(span)
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Standard forms in the order of ``KINDS`` and then of their start; ends are exclusive."""
    emails, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            emails.append(("email", start, match.end()))
        done = match.end() if match else at + 1
        at = text.find("@", done)
    found: dict[str, list[tuple[str, int, int]]] = {"ip": [], "card": [], "phone": []}
    for run in _NUMERIC.finditer(text):
        if run.end() - run.start() < 7:
            continue
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            found[kind] += [(kind, m.start(), m.end()) for m in pattern.finditer(text, run.start(), run.end()) if _valid(kind, m[0])]
    return emails + found["ip"] + found["card"] + found["phone"]


def _extra(text: str, tagged: list[tuple[str, int, int]], base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Tagged spans without outer punctuation that are plausible and clear of the base spans."""
    out = []
    for kind, start, end in tagged:
        value = text[start:end]
        start += len(value) - len(value.lstrip(".,;:!?<>[]{}\"'"))
        value = text[start:end].rstrip(".,;:!?<>[]{}\"'")
        end = start + len(value)
        shaped = {"phone": r"[(]?[0-9][0-9 ().-]+", "card": r"[0-9][0-9 .-]+", "email": r"[^@\s]+@[^@\s]+\.[^@\s]+", "ip": r"[0-9]+(\.[0-9]+){3}"}[kind]
        if re.fullmatch(shaped, value) and _valid(kind, value) and all(end <= a or start >= b for _, a, b in base):
            out.append((kind, start, end))
    return out


def find(tagger: Tagger, texts: list[str | None]) -> Iterator[tuple[list, list]]:
    """Base spans and added spans of each text; none for a null or empty text."""
    for first, stop, block in words.blocks(texts, words.SPACES, lower=False):
        tagged = _tagged_spans(tagger, block)
        for i in range(first, stop):
            text = texts[i] if isinstance(texts[i], str) else ""
            base = base_spans(text)
            yield base, _extra(text, tagged.get(i - first, []), base)


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def with_spans(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add counts of base spans, ``base_sha256`` and ``spans`` to every document.

    A null text counts as empty.  Other columns pass through; existing columns
    of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    fields = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"

    @F.pandas_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for base, extra in find(shared.value, texts.tolist()):
                kinds = [k for k, _, _ in base]
                rows.append((*map(kinds.count, KINDS), sha256(_listed(base).encode()).hexdigest(), _listed(base + extra)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    return documents.drop(*names).select(F.struct("*").alias("row"), spans("text").alias("found")).select("row.*", "found.*")


def redact(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; a null text stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text, (base, extra) in zip(texts, find(shared.value, texts.tolist())):
                done, parts = 0, []
                for kind, start, end in sorted(base + extra, key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        parts += [text[done:start], f"<{kind}>"]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if parts else text)
            yield pd.Series(out, dtype=object)

    return documents.withColumn("text", clean("text"))
