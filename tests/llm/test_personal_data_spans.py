"""Every span of the sure kinds against plain Python, on texts made up from fragments that nearly match."""

from __future__ import annotations

import random
import re

from apronflow.llm.personal_data import find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(x) <= 255 for x in match.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_spans_equal_plain_python(spark):
    rng = random.Random(8)
    parts = ["a.b@c-d.org", "@", "x@y", "@z.com", "1.2.3.4", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 123456-7", "+1 2", "0049", "é😀", " ", ".", "-", "\n", ", ", "7", "word"]
    texts = ["".join(rng.choices(parts, k=rng.choice([3, 30, 3000]))) for _ in range(60)] + [None, "", "1.1.1.1 " * 700]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for r in find_personal_data(table).collect():
        text = texts[r["doc_id"]] or ""
        for kind, pattern in PLAIN.items():
            want = [m.span() for m in re.finditer(pattern, text) if holds(kind, m[0])]
            assert [(x["start"], x["end"]) for x in r[kind]] == want, (r["doc_id"], kind)
