"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for the rest.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by
patterns and always reported.  A segment model then reads the neighbourhood of every
digit and ``@`` that is left and adds what the patterns miss, such as phone numbers
without a country code and addresses written as ``name (at) host (dot) org``.

The model scores whole segments, not words: length, digits, check sum, separators and
the word before.  Dynamic programming over segments of up to ``MOST_CHUNKS`` words
chooses boundaries and kinds together.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from touchline.llm.common import by_batch, table

KINDS = ("email", "ip", "card", "phone")
MOST_CHUNKS = 5
OUTSIDE = len(KINDS)
#: Words that often stand before a value of each kind.
CUES = {
    "email": ("email", "mail", "e-mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "visa", "mastercard", "credit"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "cell", "telephone"),
}

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")
_CHUNK = re.compile(r"[^\x20\x09-\x0D]+")
_AT, _DOT = re.compile(r"\s*[(\[]at[)\]]\s*|@"), re.compile(r"\s*[(\[]dot[)\]]\s*|\.")
_OUTER = "\"'.,;:!?<>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every pattern match, sorted by start and then kind."""
    found = []
    at, done = text.find("@"), 0
    while at >= 0:
        left = at
        while left > done and (text[left - 1].isascii() and (text[left - 1].isalnum() or text[left - 1] in "._%+-")):
            left -= 1
        if left < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((left, 0, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(s, KINDS[k], e) for s, k, e in sorted(found)]


def _features(chunks: list[str], before: str) -> tuple[str, ...]:
    """What the whole segment looks like."""
    span = " ".join(chunks).strip(_OUTER)
    digits = _NOT_DIGIT.sub("", span)
    n = len(digits)
    letters = any(c.isalpha() for c in span)
    out = [f"chunks={len(chunks)}", f"digits={n if n < 20 else 20}", f"letters={letters}"]
    mail = [_DOT.split(p) for p in _AT.split(span)]
    if len(mail) == 2 and all(re.fullmatch(r"[\w%+-]+", p) for side in mail for p in side) and len(mail[1]) > 1:
        out.append("like=email")
    if re.fullmatch(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", span):
        out.append(f"like=ip,{all(int(p) < 256 for p in span.split('.'))}")
    if not letters and n:
        groups = re.sub(r"[0-9]", "9", re.sub(r"[ .-]", " ", span))
        if re.fullmatch(r"\+?[0-9(][0-9() .-]*[0-9]", span):
            out.append(f"card={n in range(13, 20) and luhn(digits)}")
            if re.fullmatch(r"(?:\+?9{1,3} )?(?:\(99+\) ?|99+ )999+ 99+(?: 99+)*", groups) and 9 <= n <= 15:
                out.append("like=phone")
    word = before.strip(_OUTER + "()").lower()
    out.extend(f"cue={kind}" for kind, cues in CUES.items() if word in cues)
    return tuple(out)


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


class SegmentModel:
    """Weights of segment features by kind; words outside any segment score zero."""

    def __init__(self, weights: dict[tuple[str, int], float] | None = None):
        self.weights = weights or {}

    def segments(self, chunks: list[str]) -> Iterator[tuple[int, int, int, tuple[str, ...], float]]:
        for end in range(1, len(chunks) + 1):
            yield end - 1, end, OUTSIDE, (), 0.0
            for start in range(max(0, end - MOST_CHUNKS), end):
                features = _features(chunks[start:end], chunks[start - 1] if start else "")
                for kind in range(OUTSIDE):
                    yield start, end, kind, features, sum(self.weights.get((f, kind), 0.0) for f in features)

    def best(self, chunks: list[str]) -> list[tuple[int, int, int]]:
        """The highest-scoring division into segments, without the outside words."""
        best, back = [0.0] + [-math.inf] * len(chunks), [None] * (len(chunks) + 1)
        for start, end, kind, _, score in self.segments(chunks):
            if best[start] + score > best[end]:
                best[end], back[end] = best[start] + score, (start, kind)
        out, end = [], len(chunks)
        while end:
            start, kind = back[end]
            if kind != OUTSIDE:
                out.append((start, end, kind))
            end = start
        return out[::-1]

    def learn(self, chunks: list[str], truth: set[tuple[int, int, int]], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled line."""
        arcs, n = list(self.segments(chunks)), len(chunks)
        into: list[list[float]] = [[] for _ in range(n + 1)]
        ahead = [0.0] * (n + 1)
        for start, end, _, _, score in arcs:  # arcs come by their end
            into[end].append(ahead[start] + score)
            if len(into[end]) == 1 + OUTSIDE * min(end, MOST_CHUNKS):
                ahead[end] = _log_sum(into[end])
        out_of: list[list[float]] = [[] for _ in range(n + 1)]
        behind = [0.0] * (n + 1)
        for start, end, _, _, score in sorted(arcs, key=lambda a: (-a[0], a[1])):
            out_of[start].append(behind[end] + score)
            if len(out_of[start]) == 1 + OUTSIDE * min(n - start, MOST_CHUNKS):
                behind[start] = _log_sum(out_of[start])
        for start, end, kind, features, score in arcs:
            push = ((start, end, kind) in truth) - math.exp(ahead[start] + score + behind[end] - ahead[n])
            if kind != OUTSIDE and abs(push) > 1e-4:
                for f in features:
                    self.weights[f, kind] = self.weights.get((f, kind), 0.0) * (1 - 1e-4) + rate * push


def labelled_line(rng: random.Random) -> tuple[list[str], set[tuple[int, int, int]]]:
    """An invented line of words with its labelled segments, for training and tests."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        head = number(rng.choice((13, 14, 15, 15, 15)))
        digits = next(head + c for c in "0123456789" if luhn(head + c))
        return rng.choice((digits, re.sub(r"(.{4})(?=.)", r"\1-", digits), re.sub(r"(.{4})(?=.)", r"\1 ", digits)))

    def wrong_card() -> str:
        head = number(15)
        return next(head + c for c in "5678901234" if not luhn(head + c))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return rng.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{number(rng.randint(1, 2))} ({a}) {b}-{c}", f"{a} {b} {c}"))

    real = {
        0: lambda: rng.choice((f"{word()}@{word()}.com", f"{word()}.{word()} (at) {word()} (dot) org", f"{word()}[at]{word()}[dot]net")),
        1: lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        2: card,
        3: phone,
    }
    decoys = (
        lambda: f"{rng.randint(1, 20)}.{rng.randint(0, 30)}", lambda: f"{rng.randint(1, 9)}.{rng.randint(0, 9)}.{rng.randint(0, 99)}",
        lambda: number(rng.randint(1, 12)), wrong_card, lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"@{word()}",
        lambda: f"{word()}={number(3)}{word()}{number(4)}", lambda: f"{number(1)},{number(3)}", lambda: f"{number(3)} {number(3)}",
        lambda: f"{rng.randint(256, 999)}.{number(2)}.{number(3)}.{number(3)}", lambda: f"{number(2)}:{number(2)}", lambda: f"{number(4)}-{number(4)}",
    )
    chunks, truth = [], set()
    for _ in range(rng.randint(1, 4)):
        chunks.extend(word() for _ in range(rng.randint(0, 3)))
        if rng.random() < 0.5:
            chunks.extend(rng.choice(decoys)().split())
            continue
        kind = rng.randrange(OUTSIDE)
        if rng.random() < 0.4:
            chunks.append(rng.choice(CUES[KINDS[kind]]) + rng.choice(("", ":")))
        value = real[kind]().split()
        truth.add((len(chunks), len(chunks) + len(value), kind))
        value[-1] += rng.choice(("", "", ".", ","))
        chunks.extend(value)
    return chunks, truth


@lru_cache(maxsize=4)
def trained_model(lines: int = 700, rounds: int = 3, seed: int = 7) -> SegmentModel:
    """A model fitted to ``lines`` invented labelled lines; the same arguments give the same model."""
    rng, model = random.Random(seed), SegmentModel()
    data = []
    for _ in range(lines):
        chunks, truth = labelled_line(rng)
        covered = {i for s, e, _ in truth for i in range(s, e)}
        data.append((chunks, truth | {(i, i + 1, OUTSIDE) for i in range(len(chunks)) if i not in covered}))
    for turn in range(rounds):
        for chunks, truth in data:
            model.learn(chunks, truth, 0.5 / (1 + turn))
    return model


def added_spans(text: str, taken: list[tuple[int, str, int]], model: SegmentModel) -> list[tuple[int, str, int]]:
    """Spans that the segment model finds outside the ``taken`` ones."""
    found = []
    for zone in _word_runs(text, taken):
        for first, last, kind in model.best([text[s:e] for s, e in zone]):
            start, end = zone[first][0], zone[last - 1][1]
            while start < end and text[start] in _OUTER:
                start += 1
            while end > start and text[end - 1] in _OUTER:
                end -= 1
            if start < end:
                found.append((start, KINDS[kind], end))
    return found


def _word_runs(text: str, taken: list[tuple[int, str, int]]) -> Iterator[list[tuple[int, int]]]:
    """Words with a digit or ``@`` and their neighbours, in runs that no taken span interrupts."""
    borders = [0, *(x for s, _, e in _merged(taken) for x in (s, e)), len(text)]
    for left, right in zip(borders[::2], borders[1::2]):
        run: list[tuple[int, int]] = []
        at = left
        while m := _TRIGGER.search(text, at, right):
            near = max(left, m.start() - 60, run[-1][1] if run else left)
            words = [c.span() for c in _CHUNK.finditer(text, near, m.start())]
            start = m.start()
            if words and words[-1][1] == start:
                start = words.pop()[0]
            end = _CHUNK.match(text, m.start(), right).end()
            after = [c.span() for c in _CHUNK.finditer(text, end, min(right, end + 60))][:3]
            if run and text[run[-1][1] : start].strip() and len(words) > 2:
                yield run
                run = []
            run.extend([w for w in words[-2:] if not run or w[0] >= run[-1][1]])
            run.append((start, end))
            if m[0] in ("(at)", "[at]"):
                run.extend(after)
                end = run[-1][1]
            at = end
        if run:
            yield run


def _merged(spans: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    out: list[tuple[int, str, int]] = []
    for s, k, e in spans:
        if out and s < out[-1][2]:
            out[-1] = (out[-1][0], k, max(e, out[-1][2]))
        else:
            out.append((s, k, e))
    return out


def listed(spans: list[tuple[int, str, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined; code points, end exclusive."""
    return ",".join(f"{k}:{s}:{e}" for s, k, e in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``base`` and ``spans`` of every row: pattern matches, and those plus the model's.

    Null and empty texts have no spans.  Repeated rows are answered each.
    """
    model = trained_model()

    def of(batch: dict) -> dict:
        base, every = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = pattern_spans(text)
            base.append(listed(spans))
            more = added_spans(text, spans, model)
            every.append(listed(sorted(spans + more, key=lambda x: (x[0], KINDS.index(x[1])))) if more else base[-1])
        return {"id": batch["id"], "base": base, "spans": every}

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return by_batch(narrow, of, "id long, base string, spans string")


def mask_text(text: str, model: SegmentModel) -> str:
    """The text with every span replaced by its kind in angle brackets."""
    spans = pattern_spans(text)
    at, out = 0, []
    for s, k, e in _merged(sorted(spans + added_spans(text, spans, model))):
        out += [text[at:s], f"<{k}>"]
        at = e
    return "".join([*out, text[at:]])


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by its kind; null texts stay null."""
    model = trained_model()

    @pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: None if t is None else mask_text(t, model))

    return docs.withColumn(text_col, mask(F.col(text_col)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind of the pattern matches in each document, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *[count(k) for k in KINDS], F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans"
    )
