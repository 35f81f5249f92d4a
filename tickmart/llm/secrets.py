"""Credentials in text: fixed patterns first, then strings that nothing explains.

The patterns find values assigned to a name such as ``password``, cloud access
ids and long hexadecimal strings.  Keys also occur in forms that no pattern
knows.  Such a string follows a sensitive word and looks like nothing else
around it, which a compressor can measure: its novelty is the number of bytes
that it adds to the compressed text around it.  The compressor is primed with
common identifiers, so a name like ``access_token_expires_in`` adds little, and
neither does a string that the surrounding code uses again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order that settles ties; the last one is found by novelty.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
_HEX = re.compile("[0-9a-f]{32,}")
_SENSITIVE = re.compile("pass(?:word|wd|phrase)|secret|token|api[_ -]?key|credential|bearer|private[_ -]?key|access[_ -]?key", re.IGNORECASE | re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Code points after a sensitive word in which a candidate may start.
REACH = 80
#: Code points of surrounding text on each side that a candidate is compared with.
SURROUNDINGS = 400
#: Bytes that a candidate has to add for each of its own.
NOVELTY = 0.7

#: Words that identifiers in code are commonly made of.
IDENTIFIERS = """
access account action address admin alpha amount application archive argument array async attribute auth authorization
backup bearer binary body boolean bucket buffer build button bytes cache callback channel character charset check child
class client cluster code collection column command comment commit common config configuration connection console
constant container content context control cookie copy count create credential current data database date default
delete description development device dictionary directory document domain double download email enable encoding
endpoint environment error event exception execute expires export extension external factory false field file filter
final float folder format function generate get global group handler hash header height host html http https identifier
image import include index information initialize input insert instance integer interface internal invalid item json
key label language length level library limit line list load local location login logout machine manager master match
maximum message metadata method minimum model module name network null number object offset operation option order
origin output override package page parameter parent parse password path pattern permission phone policy port position
prefix primary private process production profile project property protected protocol provider public query queue
random range read record redirect refresh region register remote remove replace report repository request require
resource response result return root route sample schema scope script search secret section secure select sequence
server service session setting signature size source standard start state static status storage stream string structure
submit system table tag target task template test text thread time timeout timestamp title token total transaction true
type undefined unique update upload url user username utf8 value variable vector version view virtual void width window
worker workspace write abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 2020 2021 2022 2023 2024 2025
""".split()


def identifier_dictionary(words: list[str] = IDENTIFIERS) -> zstandard.ZstdCompressionDict:
    """A compression dictionary of words as they stand in code: plain, capitalised and in capitals."""
    forms = [form(w) for form in (str.upper, str.capitalize, str) for w in words]
    return zstandard.ZstdCompressionDict("_".join(forms).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Standard forms of credentials; spans of one kind don't overlap."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


class NoveltyScanner:
    """Finds candidates near sensitive words and measures what they add to the compressed text."""

    def __init__(self, dictionary: zstandard.ZstdCompressionDict | None = None, least: float = NOVELTY):
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary or identifier_dictionary(), write_content_size=False)
        self._least = least

    def novelty(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds to its compressed surroundings, for each of its own."""
        around = text[max(0, start - SURROUNDINGS) : start] + "\n" + text[end : end + SURROUNDINGS] + "\n"
        around = around.encode("utf-8", "replace")
        value = text[start:end].encode("utf-8", "replace")
        return (len(self._compressor.compress(around + value)) - len(self._compressor.compress(around))) / len(value)

    def spans(self, text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Novel strings near sensitive words that are clear of the ``known`` spans."""
        out, done = [], 0
        for word in _SENSITIVE.finditer(text):
            at = max(done, word.end())
            while match := _CANDIDATE.search(text, at, word.end() + REACH):
                # the search stops at its limit, the string may go on
                match = _CANDIDATE.match(text, match.start())
                at = done = match.end()
                mixed = any(c.isdigit() for c in match[0]) and any(c.isalpha() for c in match[0])
                clear = all(match.end() <= a or match.start() >= b for _, a, b in known)
                if mixed and clear and self.novelty(text, match.start(), match.end()) >= self._least:
                    out.append(("novel", match.start(), match.end()))
        return out


def with_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets`` to every document: spans of credentials by start and kind.

    ``start`` and ``end`` count code points and ``end`` is exclusive.  A null or
    empty text has none.  Other columns pass through; an existing ``secrets`` is
    replaced.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = NoveltyScanner()
        for texts in batches:
            out = []
            for text in texts:
                text = text if isinstance(text, str) else ""
                base = base_spans(text)
                out.append(sorted(base + scanner.spans(text, base), key=lambda s: (s[1], KINDS.index(s[0]))))
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in out], dtype=object)

    return documents.withColumn("secrets", found("text"))
