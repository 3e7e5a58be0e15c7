"""Verdicts on hosts, and identifiers that only their contexts give away; all texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starload.llm import personal_data, quality_rules

WORDS = [a + b for a in "ka lo mi nu re sa to vi".split() for b in "na re ti bo du".split()]


def test_a_host_that_fails_any_rule_far_more_often_takes_its_other_documents_along(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    rows = [(f"host{i % 12}", prose(30 if i % 9 else 5)) for i in range(600)]
    rows += [("symbols", prose(30) + (" # $ % & |" if i % 3 else "")) for i in range(900)]  # more than all others together
    rows += [("short", prose(30 if i % 5 == 0 else 4)) for i in range(100)]
    rows += [("new", prose(3)), (None, prose(30)), (None, None)]
    documents = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    found = quality_rules.judge_documents(documents).collect()
    assert len(found) == len(rows)
    assert {(r.host, *r.failed_rules) for r in found if r.failed_rules} == {("symbols", "many_symbols"), ("short", "few_words")}
    assert all(r.kept == (not r.base_failed and r.host not in ("symbols", "short")) for r in found)
    assert quality_rules.judge_documents(documents.limit(0)).count() == 0
    alone = quality_rules.judge_documents(documents.where("source = 'short'"))
    assert alone.where("kept = base_failed").count() == 0


def test_unseen_secrets_and_labelled_numbers_are_found_and_others_left_alone(spark):
    draw = random.Random(6)
    word = lambda: draw.choice(WORDS)
    secret = lambda size: "".join(draw.choice("0123456789abcdef") for _ in range(size))
    rows, planted = [], set()  # four of five identifiers in a context must be known for it to be trusted
    for _ in range(240):  # seeds: keys that look like some, and phone numbers that the pattern knows
        rows += [f'{word()} token = "{secret(40)}" {word()}', f"{word()} {word()} +1 (555) 555-{draw.randint(1000, 9999)} (mobile) {word()}"]
    seeds = len(rows)
    for k in range(40):
        short, number = f"k{draw.randint(10000, 99999)}x", f"555-0{draw.randint(100, 999)}-77"
        planted |= {(len(rows), "secret", short), (len(rows) + 1, "phone", number)}
        rows += [f'{word()} {word()} token = "{short}" {word()}', f"{word()} {word()} {number} (mobile) {word()}"]
        if k < 20:  # the same ones elsewhere
            planted |= {(len(rows), "secret", short), (len(rows), "phone", number)}
            rows.append(f"{word()} {word()} order {number}, {short}")
        rows.append(f"{word()} checksum {secret(40)} of part {draw.randint(10000, 99999)}")
    found = personal_data.personal_data(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string"))
    learned = {(r.doc_id, s.kind, rows[r.doc_id][s.start : s.end]) for r in found.where(F.col("doc_id") >= seeds).collect() for s in r.spans if s.learned}
    right = len(learned & planted)
    assert right >= 0.95 * len(planted) and right >= 0.95 * len(learned)
