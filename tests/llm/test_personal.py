"""Personal data against plain searches with Python's regular expressions. All names, numbers and addresses are made up."""

import random
import re
from hashlib import sha256

from ledgerline.llm import personal

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(t // 10 + t % 10 for t in twice) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _base(text):
    kinds = list(PLAIN)
    found = [(m.start(), k, m.end()) for k, kind in enumerate(kinds) for m in re.finditer(PLAIN[kind], text or "") if _is_valid(kind, m[0])]
    return [f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_valid_forms_equal_plain_searches(spark, tmp_path):
    draw = random.Random(2)
    pieces = ["4111 1111 1111 1111", "4111111111111112", "a.b@c-d.org", "x@y.com_z@w.de", "@", "+44 (20) 7946-0958", "+1 2", "192.168.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1",
              "007.08.9.010", "é𝄞", " ", "-", ".", "+", "7", "00000000000000", "\n", "word", "a@b", "%@x.y", "5500-0000 0000-0004"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", "7" * 60_000, "a" * 100_000, "1 " * 40_000, "+" + "1-" * 30_000, "x@y.com " * 2_000, "a@b.c" + ".d" * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x"), (None, "a@b.de", None)]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    got = personal.run_personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and sum(r.doc_id == 5 for r in got) == 2
    for r in got:
        want = _base("a@b.de" if r.doc_id is None else texts[r.doc_id])
        assert r.base_sha256 == sha256(",".join(want).encode()).hexdigest(), r.doc_id
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in PLAIN]
        assert set(want) <= set(r.spans.split(",")) | {""}


def test_votes_add_what_fixed_forms_miss_and_leave_clean_text_alone(spark):
    draw = random.Random(6)
    number = lambda n: "".join(draw.choice("123456789") for _ in range(n))
    held, clean = [], []
    for i in range(300):
        held += [f"Please call 0{number(3)} {number(3)} {number(4)} today", f"contact: {draw.choice(personal.GIVEN_NAMES)} Miller, mail a{i}@b.com", f"my IBAN DE{number(2)} {number(4)} {number(4)} {number(4)} {number(4)} {number(2)}"]
        clean += [f"order 0{number(3)} {number(3)} {number(4)} has left", f"version {number(1)}.{number(1)}.{number(1)}, isbn {number(13)}", "Nothing to see here."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(held + clean)], "doc_id long, text string")
    found = {r.doc_id for r in personal.find_personal_data(df, ["doc_id"]).where("size(spans) > 0").collect()}
    assert sum(i in found for i in range(900)) > 850 and sum(i in found for i in range(900, 1800)) < 10


VOTED = {
    "local_phone": r"(?<![\w+.-])(?:\([0-9]{3,5}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "person": rf"(?<!\w)(?:{'|'.join(personal.GIVEN_NAMES)}) [A-ZÉ][a-zé]+",
}


def test_voted_forms_equal_plain_searches(spark):
    draw = random.Random(4)
    pieces = ["030 1234 56789", "(0301) 555-1234", "0170/123-4567", "DE12 3456 7890 1234 5678 90", "XDE12345678901234567890", "123-45-6789", "-123-45-6789", "1123-45-6789",
              "Anna Éric", "Joanna Smith", "José Miller", "Jean Pierre Petit", "_", "é", "𝄞", " ", " ", " ", ".", "-", "+", "(", "7", "A", "\n"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(1, 15))) for _ in range(600)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = dict.fromkeys(VOTED, 0)
    for r in personal.candidates(df, ["doc_id"]).collect():
        for kind, pattern in VOTED.items():
            want = [m.span() for m in re.finditer(pattern, texts[r.doc_id], re.ASCII)]
            assert [(c.start, c.end) for c in r.found if c.kind == personal.KINDS.index(kind)] == want, (kind, texts[r.doc_id])
            counts[kind] += len(want)
    assert min(counts.values()) > 20


def test_texts_without_a_needed_character_are_not_searched(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = personal.candidates(df, ["doc_id"])._jdf.queryExecution().optimizedPlan().toString()
    assert all(re.search(rf"Contains\([^()]*(?:\([^()]*\))?[^()]*, {re.escape(c)}\) AND RLIKE", plan, re.IGNORECASE) for c in "@+"), plan[:3000]


def test_no_rows(spark):
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"]).count() == 0
