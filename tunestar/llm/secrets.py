"""Secret scan: known shapes, and windows of high entropy.

Keys of unknown shape stand out by their randomness.  A window slides over
every run of key-like characters, its entropy kept up to date from the counts
of the characters that enter and leave, once for each class of characters.
Stretches above the threshold of their class are reported.  What the allow list
explains is cut out of the run first, and the rest is scanned on its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6  # characters of an assigned value

WINDOW = 20
RUN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

# Character classes: what counts as a member, what a flagged window must hold,
# and the entropy in bits above which it looks random.  Of 20 random characters,
# hex digits reach about 3.3 bits and base-64 ones 4.1; words stay under 3.6.
CLASSES = (
    (frozenset("0123456789abcdefABCDEF"), (str.isdigit, str.isalpha), 3.0),
    (frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"), (str.isdigit, str.isupper, str.islower), 3.7),
)

# Length of each digest in base 64, where slashes belong to it.
DIGESTS = {"md5": 22, "sha1": 27, "sha256": 43, "sha384": 64, "sha512": 86}

# Random-looking strings that are no secrets: samples, UUIDs, digests named as
# such.  A sample word explains the part of a path that holds it, or a secret key
# of 40 characters that ends in it.
ALLOWED = (
    r"(?<![A-Za-z0-9+_=-])[A-Za-z0-9+_=-]*(?:EXAMPLE|example|sample|placeholder)[A-Za-z0-9+_=-]*",
    r"(?<![A-Za-z0-9+])[A-Za-z0-9+/]{30}EXAMPLEKEY(?![A-Za-z0-9+])",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    *(rf"{name}[-_=](?:[A-Za-z0-9+/]{{{size}}}(?![A-Za-z0-9+])={{0,2}}|[A-Za-z0-9+=]+)" for name, size in DIGESTS.items()),
)

_WEIGHT = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(run: str) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of ``run`` covered by windows that look random in some class."""
    for members, musts, least_bits in CLASSES:
        count: dict[str, int] = {}
        held = [0] * len(musts)
        inside, weight, begin, end = 0, 0.0, -1, -1
        for i, new in enumerate(run):
            c = count.get(new, 0)
            weight += _WEIGHT[c + 1] - _WEIGHT[c] if c < WINDOW else 0.0
            count[new] = c + 1
            inside += new in members
            held = [h + must(new) for h, must in zip(held, musts)]
            if i < WINDOW - 1:
                continue
            if inside == WINDOW and all(held) and math.log2(WINDOW) - weight / WINDOW >= least_bits:
                start = i - WINDOW + 1
                if begin >= 0 and start > end:
                    yield begin, end
                    begin = -1
                begin, end = (start if begin < 0 else begin), i + 1
            old = run[i - WINDOW + 1]
            c = count[old]
            weight -= _WEIGHT[c] - _WEIGHT[c - 1]
            count[old] = c - 1
            inside -= old in members
            held = [h - must(old) for h, must in zip(held, musts)]
        if begin >= 0:
            yield begin, end


def left_over(run: str, spans: list[tuple[int, int]]) -> Iterator[tuple[int, str]]:
    """What remains of ``run`` without ``spans``, with its place, where a window fits in."""
    at = 0
    for start, end in [*sorted(spans), (len(run), len(run))]:
        if start - at >= WINDOW:
            yield at, run[at:start]
        at = max(at, end)


def find_secrets(text: str | None, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end) in code points, by start, then kind."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(found, key=lambda s: s[1])
    new: list[tuple[int, int]] = []
    for run in RUN.finditer(text):
        if run[0].isalpha():  # words hold no digit
            continue
        if (hits := list(random_stretches(run[0]))):
            excused = [m.span() for m in allowed.finditer(run[0])] if allowed else []
            excused += [(s - run.start(), e - run.start()) for _, s, e in known if s < run.end() and e > run.start()]
            if excused:
                hits = [(at + s, at + e) for at, rest in left_over(run[0], excused) for s, e in random_stretches(rest)]
            new += [(run.start() + s, run.start() + e) for s, e in hits]
    merged: list[tuple[int, int]] = []
    for start, end in sorted(new):
        if merged and start < merged[-1][1]:  # found in both classes
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    found += [("entropy", *s) for s in merged]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, allow: tuple[str, ...] = ALLOWED) -> Column:
    """The secrets in ``text`` as an array of (kind, start, end); empty for null.

    Shapes: an assigned password, secret, token or key of 6 or more
    characters; an access key id; a run of 24 or more hex digits.  Other
    random-looking strings have the kind "entropy", unless ``allow`` (regular
    expressions) covers them.  Repeated rows get equal results.
    """
    pattern = "|".join(allow)

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        allowed = re.compile(pattern) if pattern else None
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t, allowed)] for t in batch], dtype=object)

    return scan(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch of ``spans`` (by start) replaced by ``mark``; overlapping ones together."""
    begin = F.struct(F.lit(0).alias("upto"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["upto"] + 1, F.greatest(F.lit(0), span["start"] - state["upto"]))
        apart = (span["start"] > state["upto"]) | (state["out"] == "")
        return F.struct(F.greatest(state["upto"], span["end"]).alias("upto"),
                        F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["upto"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
