"""Finding and masking personal data: written rules first, a trained tagger for what they miss.

The rules find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers in their usual spellings.  The tagger adds other
spellings it was trained on: national phone numbers, addresses that spell out
or bracket their signs, and card numbers with a wrong digit.  It reads overlapping windows wherever a text holds a digit or
a spelt-out sign, which every such span has; the windows' spans are reconciled
over the whole document.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.cluster import ship_package
from lakemart.llm.tagger import SpanTagger, classes, train

KINDS = ("email", "ip", "card", "phone")
SPANS_DDL = "array<struct<kind:string,start:int,end:int,by_rule:boolean>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]")
_NUMBERS = re.compile(r"[0-9]+")
_GROUPS = re.compile(r"(?:[ .-]?[0-9])*")
_DOMAIN_REST = re.compile(r"(?:\.?[A-Za-z0-9-])*")
_SPELT_SIGN = re.compile(r"[(\[] ?at ?[)\]]", re.I)

WINDOW, STRIDE = 96, 48
_LEAST_GAIN = 2.0
_TOGETHER = 512


def _byte(number: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = number.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str):
    """Each @ with a domain behind it and a name before it; equal to a left-to-right search, in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """What the rules find, by kind and start; ends are exclusive, positions count code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    if not _NUMBER.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_byte, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every digit and spelt-out sign with room on both sides."""
    starts: list[int] = []
    for anchors in (_NUMBER.finditer(text), _SPELT_SIGN.finditer(text)):
        for m in anchors:
            middle = m.start() // STRIDE
            starts += [k * STRIDE for k in (middle - 1, middle) if k >= 0 and k * STRIDE not in starts[-2:]]
    return sorted(set(starts))


def reconcile(spans: list[tuple[str, int, int, float]], taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The spans that do not overlap ``taken`` or one another and have the largest gain together."""
    borders = sorted((start, end) for _, start, end in taken)
    free = []
    for span in sorted(set(spans), key=lambda s: s[2]):
        k = bisect_right(borders, (span[2] - 1, float("inf")))
        if all(end <= span[1] for _, end in borders[max(0, k - len(KINDS)) : k]):
            free.append(span)
    ends, best = [s[2] for s in free], [(0.0, None, 0)]  # gain so far, span taken last, where to go on
    for k, span in enumerate(free):
        before = bisect_right(ends, span[1], 0, k)
        with_it = best[before][0] + span[3]
        best.append((with_it, span, before) if with_it > best[k][0] else (best[k][0], None, k))
    chosen, k = [], len(free)
    while k:
        _, span, before = best[k]
        if span:
            chosen.append(span[:3])
        k = before
    return chosen[::-1]


def _plausible(kind: str, text: str) -> bool:
    """Whether the tagger's span has what any such data has."""
    numbers = _NUMBERS.findall(text)
    digits = sum(map(len, numbers))
    if kind == "email":
        return bool(_SPELT_SIGN.search(text))
    if kind == "ip":
        return len(numbers) == 4 and all(map(_byte, numbers))
    # an undivided long number that the rules left out is no card
    return digits <= 19 and len(numbers) > 1 if kind == "card" else 7 <= digits <= 15


def joined(text: str, spans: list[tuple[str, int, int, float, bool]]) -> list[tuple[str, int, int, float]]:
    """The plausible spans of all windows.

    Parts of a span that a window's edge cut (marked True) are put together, and
    numbers and domains go on to their last group.  How many digits a number has
    tells cards from phones.
    """
    whole: list[tuple[str, int, int, float]] = []
    for kind, start, end, gain, _ in sorted(s for s in spans if s[4]):
        if whole and whole[-1][0] == kind and start <= whole[-1][2]:
            whole[-1] = (kind, whole[-1][1], max(end, whole[-1][2]), max(gain, whole[-1][3]))
        else:
            whole.append((kind, start, end, gain))
    out = []
    for kind, start, end, gain in whole + [s[:4] for s in spans if not s[4]]:
        if kind == "email":
            end = _DOMAIN_REST.match(text, end).end()
        elif kind != "ip":
            end = _GROUPS.match(text, end).end()
            kind = "card" if sum(map(str.isdigit, text[start:end])) > 15 else "phone"
        if _plausible(kind, text[start:end]):
            out.append((kind, start, end, gain))
    return out


def all_spans(texts: list[str], tagger: SpanTagger) -> list[list[tuple[str, int, int, bool]]]:
    """Per text the spans of the rules (marked True) and those that the tagger adds, by kind and start."""
    ruled = [rule_spans(text) for text in texts]
    places = [(row, start) for row, text in enumerate(texts) for start in windows(text)]
    tagged: list[list[tuple[str, int, int, float, bool]]] = [[] for _ in texts]
    for k in range(0, len(places), _TOGETHER):
        some = places[k : k + _TOGETHER]
        x = np.stack([classes(texts[row][start : start + WINDOW], WINDOW) for row, start in some], axis=1)
        for (row, at), spans in zip(some, tagger.decode(x)):
            for kind, start, end, gain in spans:
                cut = (start == 0 and at > 0) or (end == WINDOW and at + WINDOW < len(texts[row]))
                if gain >= _LEAST_GAIN:
                    tagged[row].append((kind, at + start, at + end, gain, cut))
    out = []
    for text, rules, spans in zip(texts, ruled, tagged):
        more = joined(text, spans)
        spans = [(*s, True) for s in rules] + [(*s, False) for s in (reconcile(more, rules) if more else [])]
        out.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def labelled_examples(count: int = 5000, seed: int = 11, width: int = 72) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Training texts with labelled spans, all made up: personal data in running words, and numbers that are none."""
    rng = random.Random(seed)

    def number(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        letters = "".join(rng.choices("abcdefghijklmnoprstuvwäé", k=rng.randint(1, 10)))
        return rng.choice((letters, letters, letters, letters.capitalize(), letters.upper())) + rng.choice(("", "", "", ",", ".", "!!", "$$$"))

    def name() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8)))

    def phone() -> str:
        sign = rng.choice((" ", "-", ".", "-"))
        return rng.choice(
            (
                f"({number(3)}) {number(3)}-{number(4)}",
                f"({number(3)}) {number(3)}{sign}{number(4)}",
                sign.join((number(3), number(3), number(4))),
                sign.join((number(3), number(3), number(4))),
                f"0{number(2)}{sign}{number(rng.randint(3, 4))}{sign}{number(4)}",
                f"0{number(2)} {number(4)} {number(4)}",
                f"0{number(4)} {number(6)}",
                f"1{sign}{number(3)}{sign}{number(3)}{sign}{number(4)}",
                f"+{number(2)} {number(3)}{sign}{number(3)}{sign}{number(3)}",
                f"+{number(rng.randint(9, 12))}",
            )
        )

    def email() -> str:
        left, right = rng.choice((("(", ")"), ("[", "]")))
        spelt = f"{name()} {left}at{right} {name()}.{name()[:3]}"
        return rng.choice((spelt, spelt, f"{name()}.{name()}{number(rng.randint(0, 2))}@{name()}.{name()[:3]}"))

    def plain_number() -> str:
        return rng.choice(
            (
                f"{number(rng.randint(1, 6))}",
                f"{number(4)}-{number(2)}-{number(2)}",
                f"{number(2)}.{number(2)}.{number(4)}",
                f"{number(2)}:{number(2)}",
                f"{number(1)}.{number(1)}.{number(2)}",
                f"{number(3)},{number(3)},{number(3)}",
                f"{number(4)}-{number(4)}",
                f"{number(rng.randint(7, 24))}",
                f"#{number(8)}",
                f"{number(3)}.{number(2)}",
                " ".join(number(rng.randint(1, 4)) for _ in range(4)),
            )
        )

    makers = {
        "email": email,
        "ip": lambda: rng.choice((".", "[.]")).join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": lambda: rng.choice(("", " ", "-")).join(number(4) for _ in range(4)),
        "phone": phone,
    }
    examples = []
    for _ in range(count):
        text, spans = "", []
        while len(text) < width:
            kind = rng.choice((*KINDS, "phone", "email")) if rng.random() < 0.25 else None
            piece = makers[kind]() if kind else plain_number() if rng.random() < 0.15 else word()
            if kind and len(text) + len(piece) <= width:
                spans.append((kind, len(text), len(text) + len(piece)))
            elif kind:
                break
            text += piece + rng.choice((" ", " ", " ", "\n", ". " if kind else " "))
        examples.append((text[:width], spans))
    return examples


@functools.lru_cache(maxsize=1)
def default_tagger() -> SpanTagger:
    """The tagger trained on the made-up examples; trained once per process."""
    return train(labelled_examples(), KINDS)


def personal_data(spark: SparkSession, text: Column, tagger: SpanTagger) -> Column:
    """The personal data in a text column: spans by kind and start.  A null text has none."""
    ship_package(spark)

    def find(texts: pd.Series) -> pd.Series:
        spans = all_spans(texts.fillna("").tolist(), tagger)
        return pd.Series([[dict(zip(("kind", "start", "end", "by_rule"), s)) for s in row] for row in spans], dtype=object)

    return F.pandas_udf(find, SPANS_DDL)(text)


def mask_text(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each stretch of personal data replaced by its kind in angle brackets."""
    out, end = [], 0
    for kind, start, stop, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def masked(spark: SparkSession, text: Column, tagger: SpanTagger) -> Column:
    """A text column with its personal data masked; texts without any, and nulls, stay as they are."""
    ship_package(spark)

    def mask(texts: pd.Series) -> pd.Series:
        spans = all_spans(texts.fillna("").tolist(), tagger)
        return pd.Series([mask_text(t, s) if s else t for t, s in zip(texts, spans)], dtype=object)

    return F.pandas_udf(mask, "string")(text)
