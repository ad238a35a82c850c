"""Format-preserving pseudonyms on made-up personal data."""

from __future__ import annotations

import datetime
import re

from odd_texts import ODD_TEXTS, odd_docs
from pyspark.sql import functions as F

from plaudit.llm.pseudonyms import permuted, pseudonymize


def luhn(number: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_permutation_is_one_to_one(spark):
    values = F.array(F.floor(F.col("id") / 70).cast("int"), F.floor(F.col("id") / 7 % 10).cast("int"), (F.col("id") % 7).cast("int"))
    sizes = F.array(F.lit(5), F.lit(10), F.lit(7))
    rows = spark.range(350).select(permuted(values, sizes, "k", "d").alias("v")).collect()
    assert len({tuple(row.v) for row in rows}) == 350
    assert all(a < 5 and b < 10 and c < 7 for (a, b, c), in rows)


def changed(spark, texts: list, key: str = "k") -> list:
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_pseudonyms string")
    return [(row.text, row.n_pseudonyms) for row in pseudonymize(docs, key).orderBy("doc_id").collect()]


def test_formats_and_links(spark):
    card = "4111111111111111"
    rows = changed(spark, [
        f"a {card} b 4111-1111-1111-1111", f"{card[:-1]}2 is no card",
        "jo.do@mail.example, x", "write jo.do@mail.example", "10.0.255.1 and 300.1.1.1",
        "1984-05-03 or 03.05.1984 or 05/23/1984 or 1984-13-41", "+1 (988) 555-2485", "123-45-6789",
    ])
    first, second = re.findall(r"[\d-]{16,}", rows[0][0])
    assert rows[0][1] == 2 and first == second.replace("-", "") != card and luhn(first) and first[0] == "4"
    assert rows[1] == (f"{card[:-1]}2 is no card", 0)
    assert rows[2][0].split(",")[0] == rows[3][0].removeprefix("write ") and "jo.do" not in rows[2][0]
    assert rows[4][0].endswith(" and 300.1.1.1") and rows[4][1] == 1
    iso, dotted, month_first, invalid = rows[5][0].split(" or ")
    assert datetime.date.fromisoformat(iso) == datetime.datetime.strptime(dotted, "%d.%m.%Y").date()
    assert datetime.datetime.strptime(month_first, "%m/%d/%Y").year // 100 == 19 and invalid == "1984-13-41"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[6][0]) and "988" not in rows[6][0]
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", rows[7][0]) and rows[7][1] == 1
    assert changed(spark, [card], "other") != changed(spark, [card])


def test_capital_secrets_and_cards_beside_numbers(spark):
    secret, card = "9F86D081884C7D65", "4111111111111111"  # made up
    spaced = "4111 1111 1111 1111"
    texts = [f"key {secret}", f"key {secret.lower()}", f"{card} 123", f"{spaced} 12", f"12 {card}", f"{spaced} 03.05.1984", card]
    rows = changed(spark, texts)
    assert [n for _, n in rows] == [1, 1, 1, 1, 1, 2, 1]
    assert re.fullmatch("key [0-9A-F]{16}", rows[0][0]) and secret not in rows[0][0]
    assert rows[0][0].lower() == rows[1][0]
    other = rows[6][0]
    assert luhn(other) and other != card
    assert rows[2][0] == f"{other} 123" and rows[4][0] == f"12 {other}"
    assert rows[3][0].replace(" ", "") == f"{other}12"
    assert rows[5][0][:19].replace(" ", "") == other and "03.05.1984" not in rows[5][0]


def test_account_numbers(spark):
    def valid(number: str) -> bool:
        signs = number.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1

    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]  # made up
    rows = changed(spark, [f"to {number}." for number in numbers] + ["AB12 4111 1111 1111 1111", "ON12 MORE DAYS"])
    found = [text[3:-1] for text, _ in rows[:3]]
    assert all(map(valid, found)) and found[0].replace(" ", "") == found[1] and not set(found) & set(numbers)
    assert [[c == " " for c in number] for number in found] == [[c == " " for c in number] for number in numbers]
    assert [number[:2] for number in found] == ["DE", "DE", "GB"]
    assert "4111 1111 1111 1111" not in rows[3][0] and rows[4] == ("ON12 MORE DAYS", 0)


def test_endless_domain(spark):
    ((text, n),) = changed(spark, ["jo@a" + ".b" * 50_000])
    assert n == 1 and text.endswith("@a" + ".b" * 50_000)


def test_other_texts_stay(spark, odd_docs):
    rows = pseudonymize(odd_docs, "k").collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    assert all(row.text == ODD_TEXTS[row.doc_id] and row.n_pseudonyms == 0 for row in rows)
    assert pseudonymize(odd_docs.where("false"), "k").count() == 0
