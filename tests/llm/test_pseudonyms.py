"""Pseudonyms keep format, validity and links; all other text stays. All values are made up."""

import datetime
import re

from pyspark.sql import functions as F

from geomarts.llm import pseudonyms


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


VALUES = [
    "jo.81@mail7.example.com",
    "97.51.17.173",
    "2024-02-29",
    "+1 (017) 555-7713",
    "04dbebab91ab85687d33eeaaf9ac699e1188f962",
    "4111111111111111",
    "4111 1111 1111 1111",
]


def test_formats_links_and_surroundings(spark):
    text = " | ".join(["début"] + VALUES + VALUES + ["4111111111111112 1234 300.1.2.3 2024-02-31 é."])
    docs = spark.createDataFrame([(1, text, 7), (2, "x" + text[5:], 7), (3, None, 7), (4, "", 7), (5, VALUES[0], 7)], "doc_id long, text string, l int")
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    parts = rows[1]["text"].split(" | ")
    assert parts[0] == "début" and parts[-1] == text.split(" | ")[-1]
    new = parts[1:8]
    assert new == parts[8:15] == rows[2]["text"].split(" | ")[1:8] and rows[5]["text"] == new[0]
    assert rows[3]["text"] is None and rows[4]["text"] == "" and rows[1]["l"] == 7
    for old, value in zip(VALUES, new):
        assert value != old
        if "@" in old or old[0] == "0":
            assert len(value) == len(old)
        elif old.count(".") == 3:
            assert all(0 <= int(o) <= 255 for o in value.split("."))
        else:
            assert re.sub(r"\d", "0", value) == re.sub(r"\d", "0", old)
    datetime.date.fromisoformat(new[2])
    assert luhn(new[5]) and re.sub(" ", "", new[6]) == new[5]
    other = pseudonyms.pseudonymise(docs, "other key").where("doc_id = 5").first()["text"]
    assert other != rows[5]["text"]


def test_cards_beside_other_numbers(spark):
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "3782 822463 10005", "6304 1234 5678 9012 347"]
    around = ["{} 12/27", "{} 123", "{}-123", "{} 97.51.17.173", "{} 2024-02-29", "{} 123 12 2027", "1234 {}", "12 {}", "{} 5500 0000 0000 0004", "{} 7@example.com"]
    rows = [(i, card, shape) for i, (card, shape) in enumerate((c, s) for c in cards for s in around)]
    docs = spark.createDataFrame([(i, shape.format(card)) for i, card, shape in rows] + [(-1 - i, c) for i, c in enumerate(cards)], "doc_id long, text string")
    out = dict(map(tuple, pseudonyms.pseudonymise(docs, "key").collect()))
    for i, card, shape in rows:
        new = out[-1 - cards.index(card)]
        assert new != card and luhn(new)
        assert new in out[i], (card, shape, out[i])
        assert not any(private in out[i] for private in ["97.51", "17.173", "2024-02-29", "5500 0000 0000 0004", "7@"])
        if shape in around[:3]:
            assert out[i].endswith(shape[2:])


def test_secrets_keep_their_case(spark):
    lower = "9233a8ec51d07b64f0e19c3d8a7b2256"
    secrets = [lower, lower.upper(), lower[:16] + lower[16:].upper()]
    docs = spark.createDataFrame([(i, f'TOKEN = "{s}"') for i, s in enumerate(secrets)], "doc_id long, text string")
    new = [r["text"][9:-1] for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert all(a != b and re.fullmatch("[0-9A-Fa-f]{32}", b) for a, b in zip(secrets, new))
    assert new[0] == new[0].lower() and new[1] == new[0].upper()
    assert new[2].lower() == new[0] and new[2][:16] == new[0][:16]


def test_permutations_reach_every_value_once(spark):
    pairs = spark.range(12 * 35).select(pseudonyms.permute_pair(F.floor(F.col("id") / 35), F.col("id") % 35, (12, 35), "k").alias("p"))
    assert pairs.distinct().count() == 12 * 35
    texts = spark.range(1000).select(pseudonyms.permute_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k", ("0123456789",)).alias("t"))
    assert texts.distinct().count() == 1000 and texts.where("length(t) <> 3").count() == 0
