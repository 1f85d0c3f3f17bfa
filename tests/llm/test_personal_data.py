"""Personal data in texts. All names, numbers and addresses here are made up for the tests."""

import random
import re

from climgrid.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + (2 * int(d)) // 10 for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    """Spans of the four basic kinds by their patterns as written."""
    found = set()
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m.group().split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.add((kind, *m.span()))
    return found


def kinds_of(text):
    return [(s[0], text[s[1]:s[2]]) for s in personal_data.spans_of(text)]


def test_basic_kinds_equal_their_plain_patterns():
    random.seed(4)
    pieces = ["a@b.c", "x_1@", "@", ".", "..", "1.2.3.4", "256.1.1.1", "001.02.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123456",
              "+", " ", "-", "7", "é", "名", "12", "a", "+1", "(", ")", "user.name@mail-9.example.com", "\n", "_"]
    for _ in range(20_000):
        text = "".join(random.choices(pieces, k=random.randrange(1, 9)))
        found = {s[:3] for s in personal_data.spans_of(text, 0.0) if s[0] in PLAIN}
        assert found == plain(text), text


def test_checksums_and_context_decide():
    assert kinds_of("Pay to DE89 3704 0044 0532 0130 00 NOW") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds_of("Pay to DE88 3704 0044 0532 0130 00 NOW") == []
    assert kinds_of("call me: 555-010-4477") == [("local_phone", "555-010-4477")]
    assert kinds_of("part 555-010-4477") == []
    assert kinds_of("his SSN is 123-45-6789") == [("social_security", "123-45-6789")]
    alone, = personal_data.spans_of("10.0.0.1")
    named, = personal_data.spans_of("server 10.0.0.1")
    assert alone[3] < named[3] < 1


def test_long_runs_take_one_pass():
    for piece in ("a", "1", "1.", "1 ", "+1", "@a", "a@", "A1", " ", "1-"):
        personal_data.spans_of(piece * 500_000)


def test_rows_and_masks(spark):
    rows = [(1, "é a@b.org, +49 30 1234567", 5), (2, None, None), (3, "", 0), (None, "nothing", 1), (1, "é a@b.org, +49 30 1234567", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = [(r.doc_id, [tuple(s)[:3] for s in r.spans]) for r in personal_data.personal_data(docs).collect()]
    both = [("email", 2, 9), ("phone", 11, 25)]
    assert found == [(1, both), (2, []), (3, []), (None, []), (1, both)]
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.collect()] == ["é <email>, <phone>", None, "", "nothing", "é <email>, <phone>"]
    assert personal_data.personal_data(docs.limit(0)).count() == 0
