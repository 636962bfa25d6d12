"""Known forms against plain patterns, and identifiers found through their context. All data is made up."""

import random
import re

from pyspark.sql import functions as F

from ledgerline.llm.personal_data import find_spans, known_forms, learn_patterns, redact, redacted, with_personal_spans

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    for kind, form in FORMS.items():
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_known_forms():
    rng = random.Random(3)
    parts = ["1", "2", "34", "0", "255", ".", ".", "@", "a", "b-", "+", "(", ")", " ", "-", "é", "_", "x.y", "4111111111111111", "\n", "+1 555"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(22)))
        assert known_forms(text) == list(plain(text)), repr(text)


def test_long_texts_take_linear_time():
    assert known_forms("1" * 300_000 + "a" * 300_000 + "@" * 1000 + "+" * 10_000) == []
    assert find_spans("a" * 300_000 + " 1" * 10_000, {}) == []


def test_contexts_reveal_other_identifiers(spark):
    rng = random.Random(6)
    number = lambda: f"+1 (555) 555-{rng.randrange(1000, 9999)}"
    texts = [f"Hello. You can call me {number()} after nine" for _ in range(30)]
    texts += [f"chapter page {number()} of" for _ in range(3)] + [f"chapter page {i}00-7 of" for i in range(60)]
    unseen = "Now call me 555/0199-23 after lunch, see chapter page 1000-7 of it"
    documents = spark.createDataFrame([(t,) for t in [*texts, unseen, None, ""]], "text string")
    patterns = learn_patterns(documents)
    spans = with_personal_spans(documents, patterns).filter(F.col("text") == unseen).first()["spans"]
    assert [(k, unseen[s:e], learned) for k, s, e, learned in spans] == [("phone", "555/0199-23", True)]
    clean = [r[0] for r in redact(documents, patterns).collect()]
    assert "Now call me [phone] after lunch, see chapter page 1000-7 of it" in clean and clean.count(None) == 1


def test_touching_spans_are_replaced_once():
    assert redacted("x 4111 1111 1111 1111@b.com y", {}) == "x [card] y"


def test_identifiers_in_groups_are_found_whole():
    patterns = {"call me _": ("phone", 1.0), "desk 2 _": ("phone", 0.9)}
    for text, want in {"call me DE89 3704 0044 0532 today": ["DE89 3704 0044 0532"], "call me (555) 010-9923.": ["(555) 010-9923"],
                       "call me GB29 NWBK 6016 1331 now": ["GB29 NWBK 6016 1331"], "at desk 2 (555) 010-9923": ["(555) 010-9923"],
                       "call me 555/0199, 2024 was fine": ["555/0199"], "call me 12 a@b.com": [], "call me 5 or 6": []}.items():
        assert [text[s:e] for _, s, e, learned in find_spans(text, patterns) if learned] == want, text
    assert len(find_spans("call me" + " 1" * 50_000, patterns)) == 1


def test_any_number_of_patterns_is_used(spark):
    count = 100_001
    patterns = spark.range(count).select(F.concat(F.lit("key "), "id", F.lit(" _")).alias("pattern"), F.lit("phone").alias("kind"),
                                         F.lit(1.0).alias("score"))
    documents = spark.createDataFrame([(f"key {i} x-{i}-77 end",) for i in (0, 5, 5, count - 1)] + [("key no x-1-77 end",)], "text string")
    clean = sorted(r[0] for r in redact(documents, patterns).collect())
    assert clean == ["key 0 [phone] end", f"key {count - 1} [phone] end", "key 5 [phone] end", "key 5 [phone] end", "key no x-1-77 end"]
