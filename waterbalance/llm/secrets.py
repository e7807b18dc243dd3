"""Credentials left in texts: known forms, and strings too random to be prose.

Known forms are matched by patterns.  Beyond them, every long run of key-like
characters is read with a sliding window.  The window keeps a count of each
character, so moving it by one character updates the Shannon entropy in
constant time; where the entropy exceeds the limit of the run's character
class, the covered characters are reported.  Known forms and allow-listed
strings are cut out of a run first, and each part left is read on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Kinds of spans in the order ties are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

SHORTEST = 20  # characters of a key
KEY_LIKE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
# Character class, window length, and bits per character above which a window
# is too random: natural words stay well below, generated keys above.  A part
# shorter than the window is one window, its limit lowered in proportion to the
# most bits that so few characters can have.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 20, 3.0),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 24, 4.0),
)
# Strings that are not secret: UUIDs, alphabets written out, and readable names
# as links and files have them, three or more words or numbers in a row.  A word
# has a vowel and at most four consonants together, in one case but for its first
# letter; a number has up to eight digits.
_WORD = r"(?=[A-Za-z]?[a-z]*[aeiouy]|[A-Z]*[AEIOUY])(?![A-Za-z]*(?i:[b-df-hj-np-tv-xz]){5})(?:[A-Za-z][a-z]*|[A-Z]+)"
_PIECE = rf"(?:{_WORD}|[a-z]|[0-9]{{1,8}})(?![A-Za-z0-9])"
ALLOWED = (
    re.compile(rf"(?<![A-Za-z0-9])(?:{_PIECE}[-_/=+]+){{2,}}{_PIECE}"),
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(?i)0123456789|abcdefghijklm|nopqrstuvwxyz|example|placeholder"),
)

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def random_ranges(text: str, window: int, limit: float) -> list[tuple[int, int]]:
    """Ranges of ``text`` covered by windows whose entropy exceeds ``limit``
    and that mix letters with digits."""
    if len(text) < window:
        return []
    weight = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts = Counter(text[:window])
    total = sum(weight[n] for n in counts.values())
    digits = sum(c.isdigit() for c in text[:window])
    ranges: list[tuple[int, int]] = []
    for start in range(len(text) - window + 1):
        if start:
            left, right = text[start - 1], text[start + window - 1]
            if left != right:
                total += weight[counts[left] - 1] - weight[counts[left]]
                counts[left] -= 1
                total += weight[counts[right] + 1] - weight[counts[right]]
                counts[right] += 1
                digits += right.isdigit() - left.isdigit()
        if log2(window) - total / window > limit and 0 < digits < window:
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], start + window)
            else:
                ranges.append((start, start + window))
    return ranges


def parts_left(start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a range outside the taken ranges that can hold a key."""
    parts = []
    for a, b in sorted(taken):
        if b > start and a < end:
            parts.append((start, a))
            start = b
    return [(a, b) for a, b in [*parts, (start, end)] if b - a >= SHORTEST]


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    runs = [m.span() for m in KEY_LIKE.finditer(text)]
    if any(end - start >= 32 for start, end in runs):
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = [(a, b) for a, _, b in found]
    for start, end in runs:
        run = text[start:end]
        if not any(c.isdigit() for c in run) or run.isdigit():
            continue
        taken = [(a, b) for a, b in known if a < end and b > start]
        taken += [(start + m.start(), start + m.end()) for allowed in ALLOWED for m in allowed.finditer(run)]
        for characters, window, limit in CLASSES:
            spans = []
            for a, b in parts_left(start, end, taken):
                for part in characters.finditer(text, a, b):
                    size = min(window, len(part[0]))
                    if size >= SHORTEST:
                        spans += [(part.start() + x, part.start() + y) for x, y in
                                  random_ranges(part[0], size, limit * log2(size) / log2(window))]
            found += [(a, 3, b) for a, b in spans]
            taken += spans
    return sorted(found)


@F.arrow_udf(T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))
def secret_spans(text: pa.Array) -> pa.Array:
    """Secrets of each text as (kind, start, end) in code points, end
    exclusive, by start and then kind.  Null and empty texts have none."""
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t.as_py() or "")]
                     for t in text], pa.list_(_SPAN))


@F.arrow_udf(T.StringType())
def redacted(text: pa.Array) -> pa.Array:
    """The text with every secret replaced by ``<kind>``; null stays null."""
    out = []
    for value in text:
        value = value.as_py()
        parts, at = [], 0
        for start, kind, end in find_spans(value or ""):
            if start >= at:
                parts += [value[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        out.append("".join([*parts, value[at:]]) if parts else value)
    return pa.array(out, pa.string())


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in its texts replaced, other columns as they
    were."""
    return docs.withColumn(text_col, redacted(F.col(text_col)))
