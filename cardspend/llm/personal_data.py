"""Find personal data in whole texts: fixed patterns, then a semi-Markov model.

Patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers. A semi-Markov conditional random field then reads the rest of
each stretch of text that holds a digit or an at sign. It scores whole candidate
segments, and a dynamic program over segments of bounded length chooses their
boundaries and kinds together. That adds what the patterns leave out: two card
numbers side by side, phone numbers without a country code, access tokens.

* A null or empty text holds nothing.
* Repeated rows give equal spans. Spans of different kinds may overlap only
  where both come from patterns.
* Other columns pass through; ``spans`` replaces an input column of that name.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone", "secret"]
# An address is the longest run of LOCAL characters before an at sign, and the host after it.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind changes no match, but keeps long runs of digits linear.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
SPAN = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("base", T.BooleanType())]))

# Longest segment of the model, in atoms (runs of letters or digits, single other characters).
MAX_ATOMS = 24
ATOM = re.compile(r"[^\W_]+|.", re.DOTALL)
# Chunks with a digit or an at sign, joined while single spaces part them.
STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*(?: [^\s0-9@]*[0-9@]\S*)*")
# Features are held for the segments that begin in so many atoms at a time.
PART_ATOMS = 400


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int, str]]:
    end = 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < host.start():
            end = host.end()
            yield start, end, "email"


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches that hold, by start, then kind."""
    found = [(m.start(), m.end(), kind) for kind, pattern in PATTERNS.items()
             for m in pattern.finditer(text) if _holds(kind, m.group())]
    return sorted([*_emails(text), *found], key=lambda s: (s[0], KINDS.index(s[2])))


FEATURES = ["bias", "digits 7", "digits 8-9", "digits 10-11", "digits 12-19", "digits other", "luhn", "no luhn",
            "one digit run", "grouped in threes and fours", "parentheses", "at sign", "dotted host", "four dotted bytes",
            "hex of 20 or more", "letters and digits of 20 or more", "has letters", "odd characters", "edge not alphanumeric",
            "touches alphanumeric", "phone word before", "secret word before", "card word before", "spaces"]
_AT = {name: i for i, name in enumerate(FEATURES)}
_WORDS_BEFORE = {
    "phone word before": re.compile(r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax)\b\W*$"),
    "secret word before": re.compile(r"(?i)(token|secret|password|api.?key|key)\W*$"),
    "card word before": re.compile(r"(?i)\b(card|visa|mastercard|amex)\b\W*$"),
}


def segment_features(text: str, start: int, end: int) -> list[int]:
    """Positions in ``FEATURES`` of what holds for the whole segment."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    n = len(digits)
    letters = any(map(str.isalpha, span))
    on = ["bias", "digits 7" if n == 7 else "digits 8-9" if n in (8, 9) else "digits 10-11" if n in (10, 11)
          else "digits 12-19" if 12 <= n <= 19 else "digits other"]
    if 12 <= n <= 19 and not letters:
        on.append("luhn" if luhn(digits) else "no luhn")
    if span == digits:
        on.append("one digit run")
    if re.fullmatch(r"(\+?[0-9]{1,3}[ .-]?)?(\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}", span):
        on.append("grouped in threes and fours")
    on += [name for name, holds in (
        ("parentheses", "(" in span), ("at sign", "@" in span), ("has letters", letters), ("spaces", " " in span),
        ("dotted host", re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span)),
        ("four dotted bytes", re.fullmatch(r"([0-9]{1,3}\.){3}[0-9]{1,3}", span) and _holds("ip", span)),
        ("hex of 20 or more", re.fullmatch(r"[0-9a-f]{20,}", span)),
        ("letters and digits of 20 or more", letters and n > 2 and re.fullmatch(r"[A-Za-z0-9_-]{20,}", span)),
        ("odd characters", re.search(r"[^\w @.()+-]", span)),
        ("edge not alphanumeric", not (span[0].isalnum() or span[0] in "+(") or not span[-1].isalnum()),
        ("touches alphanumeric", start and text[start - 1].isalnum() or end < len(text) and text[end].isalnum()),
    ) if holds]
    before = text[max(0, start - 24):start]
    on += [name for name, pattern in _WORDS_BEFORE.items() if before and pattern.search(before)]
    return [_AT[name] for name in on]


def atom_edges(text: str, start: int, end: int) -> list[int]:
    """Atom boundaries of a stretch."""
    return [start + m.start() for m in ATOM.finditer(text[start:end])] + [end]


def candidates(text: str, edges: list[int], first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate segments (as atom numbers) that begin at the atoms from first to before last, and their features."""
    segments, rows = [], []
    for i in range(first, last):
        if text[edges[i]].isspace():
            continue
        for j in range(i + 1, min(i + MAX_ATOMS, len(edges) - 1) + 1):
            span = text[edges[i]:edges[j]]
            if span[-1].isalnum() and len(span) >= 7 and re.search("[0-9@]", span):
                segments.append((i, j))
                row = np.zeros(len(FEATURES))
                row[segment_features(text, edges[i], edges[j])] = 1
                rows.append(row)
    return segments, np.array(rows).reshape(-1, len(FEATURES))


def best_segments(text: str, edges: list[int], weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Highest-scoring set of disjoint segments (begin, end, kind) of a stretch; unused atoms score 0.

    Totals are carried on from part to part, so segments may cross the parts.
    """
    n = len(edges) - 1
    total, back = [0.0] + [-np.inf] * n, [None] * (n + 1)
    settled = 0

    def settle(i: int) -> None:
        # all segments that end at i have been seen; leaving out the atom before it wins ties
        if total[i - 1] >= total[i]:
            total[i], back[i] = total[i - 1], None

    for first in range(0, n, PART_ATOMS):
        segments, found = candidates(text, edges, first, min(first + PART_ATOMS, n))
        scores = found @ weights.T
        for (i, j), kind, score in zip(segments, scores.argmax(1).tolist(), scores.max(1).tolist()):
            while settled < i:
                settled += 1
                settle(settled)
            if total[i] + score > total[j]:
                total[j], back[j] = total[i] + score, (i, j, kind)
    for i in range(settled + 1, n + 1):
        settle(i)
    chosen, j = [], n
    while j:
        if back[j] is None:
            j -= 1
        else:
            chosen.append(back[j])
            j = back[j][0]
    return chosen[::-1]


def _marginals(n: int, segments: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each segment and kind under the field, by the forward and backward sums."""
    forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    forward[0] = backward[n] = 0
    summed = np.logaddexp.reduce(scores, axis=1)
    ends: dict[int, list[int]] = {}
    begins: dict[int, list[int]] = {}
    for at, (i, j) in enumerate(segments):
        ends.setdefault(j, []).append(at)
        begins.setdefault(i, []).append(at)
    for j in range(1, n + 1):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[segments[a][0]] + summed[a] for a in ends.get(j, ()))])
    for i in range(n - 1, -1, -1):
        backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[segments[a][1]] + summed[a] for a in begins.get(i, ()))])
    outside = np.array([forward[i] + backward[j] for i, j in segments]) - forward[n]
    return np.exp(outside[:, None] + scores)


def training_examples(seed: int, count: int) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """Invented stretches of text with the personal data that they hold."""
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    word = lambda: "".join(draw.choices("abcdefghiklmnoprstuvw", k=draw.randint(2, 9)))

    def card() -> str:
        body = str(draw.choice([3, 4, 5, 6])) + number(14)
        full = next(body + str(d) for d in range(10) if luhn(body + str(d)))
        return full if draw.random() < 0.6 else draw.choice(" -").join(full[i:i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"1 ({a}) {b}-{c}", f"+1 {a} {b} {c}"])

    private = {
        "email": lambda: f"{word()}.{number(2)}@{word()}{number(1)}.{draw.choice(['com', 'org', 'example.net'])}",
        "ip": lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        "card": card, "phone": phone,
        "secret": lambda: "".join(draw.choices("0123456789abcdef", k=draw.choice([32, 40, 64]))),
    }
    harmless = [
        lambda: str(draw.randint(1900, 2030)), lambda: f"{draw.randint(1, 9)},{number(3)},{number(3)}",
        lambda: f"20{number(2)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}", lambda: f"v{number(1)}.{number(1)}.{number(2)}",
        lambda: number(draw.choice([5, 6, 8, 9, 13, 16, 22])), lambda: f"${number(2)}.{number(2)}", lambda: f"{number(2)}:{number(2)}:{number(2)}",
        lambda: f"{number(3)}/{number(4)}", lambda: f"{number(4)} {number(4)}", lambda: f"978-0-{number(3)}-{number(5)}-{number(1)}",
        lambda: f"{word()}{number(3)}", lambda: f"@{word()}{number(2)}", lambda: f"{number(3)} {number(3)} {number(3)}", ]
    for _ in range(count):
        text, spans = word() + " ", []
        for _ in range(draw.randint(1, 3)):
            if draw.random() < 0.5:
                kind = draw.choice(KINDS)
                value = private[kind]()
                text += 'token = "' if kind == "secret" and draw.random() < 0.5 else ""
                spans.append((len(text), len(text) + len(value), kind))
            else:
                value = draw.choice(harmless)()
                if luhn(re.sub("[^0-9]", "", value) or "1") and len(value) >= 12:
                    value = value[:-1] + str((int(value[-1]) + 1) % 10) if value[-1].isdigit() else value
            text += value + draw.choice([" ", " ", ", ", ". ", '" '])
        yield text.rstrip(), spans


def train(seed: int = 1, count: int = 250, epochs: int = 12, step: float = 0.3) -> np.ndarray:
    """Weights (kind, feature) that maximise the likelihood of the invented examples."""
    rows = []
    for text, spans in training_examples(seed, count):
        edges = atom_edges(text, 0, len(text))
        segments, found = candidates(text, edges, 0, len(edges) - 1)
        gold = np.zeros((len(segments), len(KINDS)))
        for at, (i, j) in enumerate(segments):
            for start, end, kind in spans:
                if (edges[i], edges[j]) == (start, end):
                    gold[at, KINDS.index(kind)] = 1
        if segments:
            rows.append((len(edges) - 1, segments, found, gold))
    weights, squares = np.zeros((len(KINDS), len(FEATURES))), np.full((len(KINDS), len(FEATURES)), 1e-6)
    weights[:, 0] = -2
    for _ in range(epochs):
        for n, segments, found, gold in rows:
            slope = (gold - _marginals(n, segments, found @ weights.T)).T @ found - 1e-4 * weights
            squares += slope ** 2
            weights += step * slope / np.sqrt(squares)
    return weights


def find(text: str, weights: np.ndarray) -> list[tuple[int, int, str, bool]]:
    """All spans (start, end, kind, from a pattern) of one text, by start, then kind."""
    base = base_spans(text)
    spans = [(*span, True) for span in base]
    taken: list[list[int]] = []  # what patterns found, as disjoint parts of the text in order
    for start, end in sorted((start, end) for start, end, _ in base):
        if taken and start <= taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])
    first = 0
    for stretch in STRETCH.finditer(text):
        at = stretch.start()
        while first < len(taken) and taken[first][1] <= at:
            first += 1
        gaps, within = [], first
        while within < len(taken) and taken[within][0] < stretch.end():
            gaps.append((at, taken[within][0]))
            at = max(at, taken[within][1])
            within += 1
        for start, end in [*gaps, (at, stretch.end())]:
            if end - start < 7 or not re.search("[0-9@]", text[start:end]):
                continue
            edges = atom_edges(text, start, end)
            spans += [(edges[i], edges[j], KINDS[kind], False) for i, j, kind in best_segments(text, edges, weights)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def annotate(documents: DataFrame, text: str = "text", weights: np.ndarray | None = None,
             redact: bool = False) -> DataFrame:
    """Add ``spans`` (kind, start, end in code points, base); ``redact`` also replaces them by their kind."""
    model = train() if weights is None else weights
    documents = documents.drop(*({"spans"} - {text}))

    def annotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            hinted = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)
            rows = {i: find(column[i].as_py(), model) for i in np.flatnonzero(hinted.to_numpy(zero_copy_only=False))}
            spans = pa.array([[{"kind": k, "start": s, "end": e, "base": b} for s, e, k, b in rows.get(i, ())]
                              for i in range(batch.num_rows)],
                             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])))
            if redact and any(rows.values()):
                texts = column.to_pylist()
                for i, found in rows.items():
                    texts[i] = replaced(texts[i], found)
                batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, column.type))
            yield batch.append_column("spans", spans)

    return documents.mapInArrow(annotated, T.StructType([*documents.schema, T.StructField("spans", SPAN)]))


def replaced(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in angle brackets."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]
