"""Personal data against Python's own pattern search.  All addresses and numbers are made up for the test."""

import random
import re
from collections import Counter

from galeforce.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_search(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


def found_in(spark, texts, **options):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return {r.doc_id: r.spans for r in find_personal_data(rows, **options).collect()}


def test_exact_places_are_those_of_a_plain_search(spark):
    draw = random.Random(3)
    parts = ["a.b", "@", "mail", ".com", "-", " ", ".", "+", "1", "25", "256", "4111111111111111", "(", ")", "é𝛼", "_", "\n", "0", "x", "10.0.0.7", "+49 30 123456"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 60))) for _ in range(1500)]
    for doc, spans in found_in(spark, texts).items():
        assert [(s.kind, s.start, s.end) for s in spans if s.exact] == by_search(texts[doc]), texts[doc]


def test_very_long_texts(spark):
    texts = ["7" * 60_000, "a." * 30_000 + "@", "a@" + "b." * 30_000 + "c", "12 x " * 20_000 + "call +49 30 1234567", "1.2.3.4 " * 3000]
    for doc, spans in found_in(spark, texts).items():
        assert Counter((s.kind, s.start, s.end) for s in spans if s.exact) == Counter(by_search(texts[doc]))


def test_loose_places_are_told_apart(spark):
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220"]
    texts = [f"pay by card {c} or call +1 (212) 555-01{i:02} today" for i in range(50) for c in cards]
    texts += [f"order {9000000000000000 + 7919 * i} was sent" for i in range(100)]
    hidden = len(texts)
    texts += ["by card 4111111111111111 5500005555555559 please", "call +1 (212) 555-0199 10.20.30.40 now"]
    found = found_in(spark, texts)
    added = {doc: [(s.kind, texts[doc][s.start : s.end]) for s in spans if not s.exact] for doc, spans in found.items()}
    assert added[hidden] == [("card", "4111111111111111"), ("card", "5500005555555559")]
    assert added[hidden + 1] == [("phone", "+1 (212) 555-0199")]
    assert not any(spans for doc, spans in added.items() if doc < hidden)


def test_documents_with_odd_texts(documents, no_documents):
    rows = find_personal_data(documents).collect()
    assert len(rows) == documents.count() and not any(r.spans for r in rows)
    assert find_personal_data(no_documents).count() == 0
