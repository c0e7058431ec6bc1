"""Spans of personal data against the plain patterns; every address and number here is made up for the test."""

import hashlib
import random
import re

from conform.llm.personal_data import document_personal_data, find_personal_data, mask_personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    """Base spans by the patterns as they are stated, each kind by itself."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, text or "", re.ASCII) if ok(m[0])]


def made_up_texts():
    rng = random.Random(11)
    parts = ["a.b+c@mail-1.example.org", "_x@y.zz", "@", "1.2.3.4", "300.1.1.1", "01.002.3.4", ".", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "4222222222222222222", "+1 (555) 010-0199", "+1", "+44 20 7946 0958 000000", " ", " ", "é", "中",
             "\n", "7", "-", "word", "%", "()"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(400)]
    return [*texts, texts[0], None, "", "9" * 20000, "a" * 20000, "1.2.3.4 " * 700, "a1." * 3000 + "@x.y"]


def test_base_spans_equal_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id int, text string, Spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in ("email", "ip", "card", "phone")]
           for r in find_personal_data(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_more_kinds_need_their_validator_or_context(spark):
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    texts = ["Pay GB82 WEST 1234 5698 7654 32 now", "Pay GB83 WEST 1234 5698 7654 32 now", f'token = "{key}"', f"sum {key}",
             "my SSN is 123-45-6789.", "part 123-45-6789.", "SSN 000-45-6789"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got == {0: [("iban", "GB82 WEST 1234 5698 7654 32")], 1: [], 2: [("secret", key)], 3: [],
                   4: [("ssn", "123-45-6789")], 5: [], 6: []}


def test_masked_texts_keep_all_else(spark):
    texts = ["Wrïte to a@b.co, or +1 555 010 0199!", "nothing", None, "", "x@1.2.3.4 end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r.text for r in mask_personal_data(find_personal_data(docs)).collect()}
    assert got == {0: "Wrïte to [EMAIL], or [PHONE]!", 1: "nothing", 2: None, 3: "", 4: "[EMAIL] end"}
    assert find_personal_data(docs.where("false")).collect() == []


def test_stored_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = document_personal_data(spark, small).collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        spans = plain(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in ("email", "ip", "card", "phone")]
        assert set(joined.split(",")) - {""} <= set(r.spans.split(","))


def test_many_spans_are_masked(spark):
    """Addresses made up for the test, in a text much longer than the pieces that it is cut from."""
    gaps = ["é😀 " * (i % 40) + "or " for i in range(1500)]
    text = "".join(f"{gap}w{i}@example.org " for i, gap in enumerate(gaps)) + "end" * 3000
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert mask_personal_data(find_personal_data(docs)).first().text == "".join(f"{gap}[EMAIL] " for gap in gaps) + "end" * 3000
