"""Personal data: the rules against plain patterns, the tagger's gradient and held-out accuracy, and masking.

All addresses, numbers and texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from lakemart.llm import personal_data, tagger
from pyspark.sql import functions as F

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = "".join(str(int(d) * (1 + k % 2)) if int(d) * (1 + k % 2) < 10 else str(int(d) * 2 - 9) for k, d in enumerate(digits[::-1]))
            fits = {
                "email": True,
                "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                yield kind, *m.span()


def test_rules_equal_plain_patterns():
    rng = random.Random(7)
    for _ in range(20_000):
        text = "".join(rng.choices("ab@..1234567890123 +-()@_é", k=rng.randint(0, 40)))
        assert personal_data.rule_spans(text) == list(_plain(text)), text


def test_gradient_equals_differences():
    model = tagger.SpanTagger.untrained(("a", "b"), hidden=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    rng = np.random.default_rng(0)
    x, tags = rng.integers(0, tagger.CLASSES, (5, 2)), np.array([[0, 1], [1, 2], [2, 0], [3, 0], [4, 1]])
    _, grads = model.gradients(x, tags)
    for name, weights in model.weights.items():
        at = tuple(rng.integers(0, n) for n in weights.shape)
        kept, sides = weights[at], []
        for step in (1e-4, -1e-4):
            weights[at] = kept + step
            sides.append(model.gradients(x, tags)[0])
        weights[at] = kept
        assert abs((sides[0] - sides[1]) / 2e-4 - grads[name][at]) < 1e-3


def test_tagger_on_held_out_examples():
    model, hits, wrong, missed = personal_data.default_tagger(), 0, 0, 0
    examples = personal_data.labelled_examples(600, seed=99)
    found = model.decode(np.stack([tagger.classes(text, 72) for text, _ in examples], axis=1))
    for (_, spans), tagged in zip(examples, found):
        tagged = {s[:3] for s in tagged}
        hits, wrong, missed = hits + len(tagged & {*spans}), wrong + len(tagged - {*spans}), missed + len({*spans} - tagged)
    assert hits / (hits + wrong) > 0.9 and hits / (hits + missed) > 0.9


# Made-up sentences; every bracketed stretch is personal data.
SENTENCES = """
Call me on <555-123-4567> today.
You can reach our office at <(212) 555-0187> between nine and five.
Ring <020 7946 0958> for bookings.
Her mobile: <07700 900123>
Fax <030-123-4567> or write.
write to <jane [at] example.org> please
Contact: <bob.smith (at) mail.example.com>
mail me: <anna(at)firma.de>
The server is at <192.168.1.20> port 80.
Card <4539 1488 0343 6467> expires soon.
Send it to <support [at] shop.io> or call <555 010 4477>.
Tel. <(030) 123 4567>, Berlin
For help dial <1-800-555-0199>.
his phone is <617-555-0149> and hers <617-555-0150>
Question? ask <info (at) company.net>
we met; her cell was <(917) 555-0111>, I think
card no <4539-1488-0343-6468>
the host <10[.]0[.]0[.]7> is down again
In 2019-03-04 we sold 1,234,567 units for 12.50 each.
Order #12345678 shipped 2020, flight 447 left at 12:45 on 03.04.2021.
ISBN 978-3-16-148410-0, population 8 123 456 in 2001
"""


def test_personal_data_in_sentences():
    texts, wanted = [], []
    for line in SENTENCES.strip().splitlines():
        parts = re.split("[<>]", line)
        texts.append("".join(parts))
        wanted.append(set(parts[1::2]))
    found = [{text[a:b] for _, a, b, _ in spans} for text, spans in zip(texts, personal_data.all_spans(texts, personal_data.default_tagger()))]
    assert sum(len(f & w) for f, w in zip(found, wanted)) >= 0.9 * sum(map(len, wanted))
    assert not any(f - w for f, w in zip(found, wanted) if not w)


def test_long_numbers_and_window_edges():
    texts = ["0" * 5000 + ".1.1.1", "9" * 9000, "x" * 90 + " 212-555-0100 " + "y" * 50, "1.2.3." + "7" * 5000]
    found = personal_data.all_spans(texts, personal_data.default_tagger())
    assert found[0] == [("ip", 0, 5006, True)] and found[1] == found[3] == []
    assert found[2] == [("phone", 91, 103, False)]
    halves = [("email", 0, 60, 5.0, True), ("email", 48, 96, 7.0, True)]
    text = "a" * 50 + " (at) " + "b" * 39 + ".com end"
    assert personal_data.joined(text, halves) == [("email", 0, 99, 7.0)]


def test_reconciling_prefers_the_larger_gain():
    spans = [("phone", 0, 5, 3.0), ("phone", 4, 9, 4.0), ("phone", 9, 12, 1.0), ("phone", 20, 30, 9.0)]
    assert personal_data.reconcile(spans, [("ip", 25, 26)]) == [("phone", 4, 9), ("phone", 9, 12)]


@pytest.mark.parametrize("text", [None, "", "Nothing to see in 2019.", "word " * 20_000])
def test_clean_texts_stay(spark, text):
    table = spark.createDataFrame([(text,)], "text string")
    model = personal_data.default_tagger()
    row = table.select(
        personal_data.masked(spark, F.col("text"), model), personal_data.personal_data(spark, F.col("text"), model)
    ).first()
    assert row[0] == text and row[1] == []


def test_masking(spark):
    table = spark.createDataFrame([("Write to jo@example.com or 10.0.0.7, thanks.",)], "text string")
    masked = table.select(personal_data.masked(spark, F.col("text"), personal_data.default_tagger())).first()[0]
    assert masked == "Write to <email> or <ip>, thanks."
