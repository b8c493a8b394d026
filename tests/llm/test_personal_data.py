"""Personal data: plain patterns as the yardstick, and words that give a value away."""

import re

import pytest
from pyspark.sql import functions as F

from faregrid.llm import personal_data
from faregrid.llm.personal_data import find_personal, passes_luhn

#: The rules as one pattern and one test for each kind; slow on long runs, but plain.
PLAIN = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
         (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
         (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19
          and passes_luhn(re.sub(r"\D", "", m))),
         (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15)]

#: Made-up addresses and numbers, whole ones and broken ones.
TEXTS = ["", "a@b.cc_d@e.f", "a@b@c.d", "@x.y", "x@y", "..a@b-.c.d.", "é.a@b.cé", "1.2.3.4.5.6.7.8", "1.2.3.256 01.002.3.4",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "4111  1111 1111 1111", "+1 (555) 010-9999x", "+1 555", "++49 30 1234567 ",
         "+4111111111111111 a+b@c.de 10.0.0.1", "0" * 14, "5 " * 9, "+" * 5 + "1" * 12, "٣٣٣.1.2.3.4"]


def plain(text):
    return sorted((m.start(), k, m.end()) for k, (pattern, good) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text) if good(m[0]))


@pytest.mark.parametrize("text", TEXTS + [" ".join(TEXTS), "".join(TEXTS), ".".join(TEXTS)])
def test_spans_equal_plain_patterns(text):
    assert find_personal(text) == plain(text)


def test_long_runs_take_one_pass():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1 " * 100_000, "@" * 300_000, "a@" * 150_000):
        find_personal(run)


def made_up_letters():
    """One made-up person whose surname hardly stands anywhere but near their address."""
    near = [(k, f"letter{k} from Quillfeather at q.f@mail.example number{k} thanks the team") for k in range(8)]
    return near + [(k, f"the team wrote text{k} today") for k in range(8, 60)] + [(60, None), (61, ""), (7, near[7][1])]


def test_words_that_disclose_a_value_go(spark):
    rows = spark.createDataFrame(made_up_letters(), "doc_id long, text string").withColumn("Personal", F.lit(1))
    got = personal_data.sanitise(rows).collect()
    assert len(got) == len(made_up_letters())
    assert sorted(got[0].asDict()) == ["doc_id", "personal", "text"]
    for row in got:
        kinds = [s.kind for s in row.personal]
        if row.doc_id < 8:
            # "from", "at" and "thanks" stand nowhere else either; "the" and "team" do.
            assert "email" in kinds and kinds.count("term") == 4
            assert "Quillfeather" not in row.text and "q.f@" not in row.text
            assert f"letter{row.doc_id}" in row.text and "the team" in row.text
        else:
            assert kinds == [] and "[" not in row.text


def test_few_texts_or_copies_disclose_nothing(spark):
    letter = made_up_letters()[0][1]
    rows = spark.createDataFrame([(k, letter) for k in range(50)] + made_up_letters()[8:], "doc_id long, text string")
    assert {s.kind for r in personal_data.sanitise(rows).collect() for s in r.personal} == {"email"}
    assert personal_data.sanitise(rows.limit(0)).count() == 0
