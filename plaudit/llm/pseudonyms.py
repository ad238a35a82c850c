"""Format-preserving pseudonyms for personal data, as plain SQL expressions.

Validated numbers and dates, addresses and keys are replaced by others of the
same format: digits stay digits, a card number keeps a correct check digit, a
date stays a date of its century.  A keyed Feistel network permutes the values of
each format, so equal values get equal pseudonyms in all documents and different
values different ones, without any table of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What is looked for; a match is validated before it is replaced.
EMAIL = r"(?<![\w.%+-])[\w%+-][\w.%+-]*+@[\w-]++(?:\.[\w-]++)++"
ACCESS_KEY = r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b"
#: An international bank account number, with or without spaces.
ACCOUNT = r"\b[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b"
HEX_SECRET = r"\b(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{16,}\b"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
ISO_DATE = r"\b\d{4}-\d\d-\d\d\b"
DAY_DATE = r"\b\d\d([./])\d\d\1\d{4}\b"
#: A card number that ends where another number, date or address begins.
CARD_BEFORE = r"(?<![\w-])(?:\d{13,19}(?![\w-])|\d{4}(?:[ -]\d{4}){3}(?=[ -]\d{1,3}[.:/]\d))"
#: A card number in usual notation among other digits.
CARD_WITHIN = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\b|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}\b"
NATIONAL_ID = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"


def permuted(values: Column, sizes: Column, key: str, domain: str) -> Column:
    """A keyed permutation of integer arrays whose i-th element lies below ``sizes[i]``.

    Each round adds to one half of the array, element by element and modulo its
    size, numbers drawn from a hash of the key and the other half.
    """
    half = F.floor(F.size(values) / 2).cast("int")

    def step(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, 1, half))
        message = F.concat_ws("|", F.lit(key), F.lit(domain), number.cast("string"), F.array_join(other.cast("array<string>"), ","))
        digest = F.sha2(message, 256)
        return F.transform(
            F.arrays_zip(state.alias("v"), sizes.alias("m")),
            lambda pair, i: F.when(
                (i < half) == first,
                (pair["v"] + F.conv(F.substring(digest, i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")) % pair["m"],
            ).otherwise(pair["v"]),
        )

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), values, step)


def permuted_signs(text: Column, key: str, domain: str, letters: int = 26) -> Column:
    """``text`` with its ASCII digits and letters permuted, each within its own class."""
    own = F.filter(F.split(text, ""), lambda c: c.rlike("[0-9A-Za-z]"))
    first = F.transform(
        own, lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[A-Z]"), 65).otherwise(97)
    )
    values = F.zip_with(own, first, lambda c, base: F.ascii(c) - base)
    sizes = F.transform(own, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(letters))
    signs = F.zip_with(permuted(values, sizes, key, domain), first, lambda v, base: F.char(v + base))
    return _filled(text, "[0-9A-Za-z]", signs)


def _filled(layout: Column, sign: str, signs: Column) -> Column:
    """``layout`` with the n-th character that matches ``sign`` replaced by ``signs[n]``."""
    return _joined(F.split(layout, sign, -1), signs)


def _joined(gaps: Column, between: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, between, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), ""
    )


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a number's digits, its last digit included."""
    return F.aggregate(
        F.transform(
            F.reverse(F.filter(F.split(digits, ""), lambda c: c != "")),
            lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
                c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)
            ),
        ),
        F.lit(0),
        lambda total, value: total + value,
    )


def _card(text: Column, key: str) -> Column:
    """Another card number of the same issuer class with a correct check digit."""
    digits = _digits(text)
    body = F.concat(
        F.substring(digits, 1, 1),
        permuted_signs(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"),
    )
    check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    number = F.filter(F.split(F.concat(body, check), ""), lambda c: c != "")
    return F.when(_check_sum(digits) % 10 == 0, _filled(text, "[0-9]", number))


def _card_within(text: Column, key: str) -> Column:
    """``text`` with another card number in place of the one next to other digits."""
    number = F.regexp_extract(text, CARD_WITHIN, 0)
    return F.when(number != "", F.replace(text, number, _card(number, key)))


def _remainder(signs: Column) -> Column:
    """``signs`` as a number modulo 97, with A to Z standing for 10 to 35."""
    return F.aggregate(
        F.filter(F.split(signs, ""), lambda c: c != ""),
        F.lit(0),
        lambda total, c: F.when(c.rlike("[0-9]"), total * 10 + c.cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97,
    )


def _account(text: Column, key: str) -> Column:
    """Another account number of the same country with correct check digits."""
    signs = F.translate(text, " ", "")
    country, check, own = (F.substring(signs, start, length) for start, length in ((1, 2), (3, 2), (5, 30)))
    other = permuted_signs(own, key, "account")
    digits = F.lpad((98 - _remainder(F.concat(other, country, F.lit("00")))).cast("string"), 2, "0")
    number = F.filter(F.split(F.concat(country, digits, other), ""), lambda c: c != "")
    return F.when(_remainder(F.concat(own, country, check)) == 1, _filled(text, "[0-9A-Z]", number))


def _network_address(text: Column, key: str) -> Column:
    parts = F.split(text, r"\.").cast("array<int>")
    changed = permuted(parts, F.array_repeat(F.lit(256), 4), key, "address")
    return F.when(F.array_max(parts) < 256, F.array_join(changed.cast("array<string>"), "."))


def _date(text: Column, key: str) -> Column:
    """Another day of the same century in the same notation.

    A century's number of days is the product of the two array sizes.
    """
    slashed = F.regexp_replace(text, r"\.", "/")
    iso, day_first, month_first = "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy"
    day = F.coalesce(*(F.try_to_date(slashed, form) for form in (iso, day_first, month_first)))
    century = F.floor(F.year(day) / 100).cast("int")
    start = F.make_date(century * 100, F.lit(1), F.lit(1))
    longer = century % 4 == 0
    high, low = F.when(longer, 75).otherwise(92), F.when(longer, 487).otherwise(397)
    days = F.datediff(day, start)
    changed = permuted(F.array(F.floor(days / low).cast("int"), days % low), F.array(high, low), key, "date")
    moved = F.date_add(start, changed[0] * low + changed[1])
    written = (
        F.when(text.contains("-"), F.date_format(moved, iso))
        .when(F.try_to_date(slashed, day_first).isNull(), F.date_format(moved, month_first))
        .otherwise(F.date_format(moved, day_first))
    )
    return F.when(text.contains("."), F.translate(written, "/", ".")).otherwise(written)


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match, or null if it isn't a valid value."""

    def follows(*patterns: str) -> Column:
        return found.rlike(f"^(?:{'|'.join(patterns)})$")

    secret = permuted_signs(found, key, "secret", letters=6)
    at = F.instr(found, "@")
    country = F.length(F.regexp_extract(found, r"^\+\d{1,3}(?=[ .-])|^\+\d\d?", 0))
    return (
        F.when(
            at > 0,
            F.concat(permuted_signs(F.substring(found, F.lit(1), at - 1), key, "mail"), F.substring(found, at, F.length(found))),
        )
        .when(follows(ACCESS_KEY), F.concat(F.substring(found, 1, 4), permuted_signs(F.substring(found, 5, 16), key, "key")))
        .when(follows(ACCOUNT), F.coalesce(_account(found, key), F.when(follows(HEX_SECRET), secret), _card_within(found, key)))
        .when(follows(HEX_SECRET), secret)
        .when(follows(ADDRESS), _network_address(found, key))
        .when(follows(ISO_DATE, DAY_DATE), _date(found, key))
        .when(follows(NATIONAL_ID), permuted_signs(found, key, "national"))
        .when(follows(PHONE), F.concat(F.substring(found, F.lit(1), country), permuted_signs(F.substring(found, country + 1, F.length(found)), key, "phone")))
        .otherwise(F.coalesce(_card(found, key), _card_within(found, key)))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """``struct<text, n_pseudonyms>``: the text with every valid value replaced.

    Null texts stay null with 0 pseudonyms.  Texts without such values are
    returned as they are.
    """
    sought = "|".join((EMAIL, ACCESS_KEY, ACCOUNT, HEX_SECRET, ISO_DATE, DAY_DATE, NATIONAL_ID, PHONE, ADDRESS, CARD_BEFORE, CARD))
    matches = F.regexp_extract_all(text, F.lit(sought), F.lit(0))
    replaced = F.transform(
        matches, lambda found: F.struct(found.alias("found"), _pseudonym(found, key).alias("pseudonym"))
    )

    def finished(parts: Column) -> Column:
        values = F.transform(parts, lambda part: F.coalesce(part["pseudonym"], part["found"]))
        count = F.size(F.filter(parts, lambda part: part["pseudonym"].isNotNull()))
        return F.struct(
            _joined(F.split(text, sought, -1), values).alias("text"), count.alias("n_pseudonyms")
        )

    untouched = F.struct(text.alias("text"), F.lit(0).alias("n_pseudonyms"))
    # A one-element transform evaluates the replacements once for both results.
    return F.when(
        text.rlike("[0-9@]"), F.transform(F.array(replaced), finished)[0]
    ).otherwise(untouched)


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its ``text`` with pseudonyms and their number ``n_pseudonyms``.

    Runs without a shuffle.  Texts of any length are searched as a whole.  Repeated
    rows are treated each, an empty table gives an empty result, and columns other
    than the two named are ignored.
    """
    changed = pseudonymized(F.col(text_col), key)
    return docs.select(F.col(id_col), changed.alias("changed")).select(id_col, "changed.*")
