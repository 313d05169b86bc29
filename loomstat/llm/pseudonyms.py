"""Replace personal data by format-preserving pseudonyms, in DataFrame operations only.

Numbers and dates that pass validation are permuted within their format by a keyed Feistel
network: a card number becomes another valid card number, an account number (IBAN) another valid one, a date another date, and equal
values become equal pseudonyms in every document. Whoever holds the key can undo it.
Addresses and secrets have no small format; they become keyed hashes of the same shape.
Numbers that fail validation (a wrong check digit, say) are not personal data and stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstat.llm.stored import fresh_name

ROUNDS = 10

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,24}(?![A-Za-z])"
# The look behind is costly, so it comes after the cheap tests.
SECRET = r"(?<![A-Za-z0-9_/+.-])(?=[A-Za-z0-9_/+.-]{16})(?<=(?i:key|token|secret|password|passwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[A-Za-z0-9_/+.-]{16,}+"
# Passwords may be short: anything but a plain word after their name.
PASSWORD = r"(?<=(?i:password|passwd|pwd)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)(?=[^\s\"',;]*[^\s\"',;.A-Za-z])[^\s\"',;]{4,}+"
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
# Between two digits of a phone number.
_GAP = r"(?: / |[ \u00A0\u202F./-]?\(|\)[ \u00A0\u202F./-]?|[ \u00A0\u202F./-])?"
_NO_DATE = r"(?!(?:19|20)\d\d-\d\d-\d\d|\d{1,2}[./]\d{1,2}[./](?:19|20)\d\d)"
# North American numbers, numbers with a country code in any grouping, and national ones with a leading 0.
PHONE = (r"(?<![\d+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
         rf"|(?:(?<![\d+])\+|(?<![\p{{L}}\d+])(?<!\d[.,:/-])00)[1-9](?:{_GAP}{_NO_DATE}\d){{7,14}}(?!\d)"
         r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])"
         rf"|\(0[1-9]\d{{0,4}}\)(?:{_GAP}{_NO_DATE}\d){{6,10}}(?![\d:])"
         rf"|(?<![\p{{L}}\d+])(?<!\d[.,:/-])0[1-9](?:{_GAP}{_NO_DATE}\d){{7,10}}(?![\d:])")
# Length of an account number (IBAN) by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![A-Za-z0-9])(?=[A-Z]{2}\d\d)(?:" + "|".join(
    rf"(?:{'|'.join(names.split())})\d\d(?:[ \u00A0\u202F]?[A-Z0-9]){{{length - 4}}}" for length, names in _IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])"
# Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<![\d.-])(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-\d\d-\d\d|\d{1,2}(?<mark>[./])\d{1,2}\k<mark>(?:19|20)\d\d)(?![\d-])"
ANY = "|".join((SECRET, PASSWORD, EMAIL, DATE, SOCIAL, ADDRESS, IBAN, CARD, PHONE))

# 73,049 days from 1900 to 2099 are 17 * 4,297.
_FIRST_DAY, _DAY_HIGH, _DAY_LOW = "1900-01-01", 17, 4297


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _permute(high: Column, low: Column, high_size: Column, low_size: Column, key: str) -> Column:
    """Permute the pairs (high, low), 0 <= high < high_size and 0 <= low < low_size.

    Rounds alternately add a keyed hash of one half to the other, which can be undone.
    """
    def hashed(turn: Column, half: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), high_size, low_size, turn, half)
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def step(pair: Column, turn: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.struct(F.when(turn % 2 == 0, (a + hashed(turn, b) % high_size) % high_size).otherwise(a).alias("a"),
                        F.when(turn % 2 == 1, (b + hashed(turn, a) % low_size) % low_size).otherwise(b).alias("b"))

    start = F.struct(high.cast("long").alias("a"), low.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(digits: Column, key: str) -> Column:
    """Permute strings of 2 to 36 digits among those of the same length."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")

    def ten_to(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")

    pair = _permute(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size), ten_to(left), ten_to(size - left), key)
    return _once(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, F.lit("0")),
                                          F.lpad(p["b"].cast("string"), size - left, F.lit("0"))))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; valid numbers have a multiple of ten."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise((digit * 2) % 10 + F.floor(digit / 5).cast("int"))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _fill(form: Column, digits: Column) -> Column:
    """Put ``digits`` in place of the digits of ``form``, keeping everything else."""
    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        new = F.when(is_digit, F.substring(state["left"], 1, 1)).otherwise(char)
        left = F.when(is_digit, F.substring(state["left"], 2, 99)).otherwise(state["left"])
        return F.struct(F.concat(state["out"], new).alias("out"), left.alias("left"))

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("out"), digits.alias("left")), put)["out"]


def _card(found: Column, digits: Column, key: str) -> Column:
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    whole = _once(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(check_sum(digits) % 10 == 0, _fill(found, whole)).otherwise(found)


def _remainder(account: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters moved to the end; 1 if it is valid."""
    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def _account(found: Column, key: str) -> Column:
    """Another valid account number of the same country: its digits permuted, its letters kept."""
    country, rest = F.substring(found, 1, 2), F.substring(found, F.lit(5), F.length(found))
    plain = lambda text: F.regexp_replace(text, "[^A-Z0-9]", "")
    new = _once(_fill(rest, permute_digits(F.regexp_replace(rest, r"\D", ""), key)), lambda r: F.concat(
        country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), plain(r)))).cast("string"), 2, "0"), r))
    return F.when(_remainder(plain(found)) == 1, F.coalesce(new, found)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    parts = F.split(found, "[./-]")
    first, second, third = (F.element_at(parts, k).cast("int") for k in (1, 2, 3))
    iso = first > 31
    day_first = F.try_to_timestamp(F.format_string("%04d-%02d-%02d", third, second, first), F.lit("yyyy-MM-dd"))
    month_first = F.try_to_timestamp(F.format_string("%04d-%02d-%02d", third, first, second), F.lit("yyyy-MM-dd"))
    day = F.when(iso, F.try_to_timestamp(found, F.lit("yyyy-MM-dd"))).otherwise(F.coalesce(day_first, month_first)).cast("date")
    start, sizes = F.lit(_FIRST_DAY).cast("date"), (F.lit(_DAY_HIGH).cast("long"), F.lit(_DAY_LOW).cast("long"))
    pair = _once(F.datediff(day, start), lambda n: _permute(F.floor(n / _DAY_LOW), n % _DAY_LOW, *sizes, key))
    new = _once(pair, lambda p: F.date_add(start, (p["a"] * _DAY_LOW + p["b"]).cast("int")))
    mark = F.regexp_extract(found, "[./]", 0)
    form = F.when(iso, "yyyy-MM-dd").when(day_first.isNotNull(), "dd-MM-yyyy").otherwise("MM-dd-yyyy")
    text = F.call_function("date_format", new, form)
    return F.coalesce(F.when(iso, text).otherwise(F.replace(text, F.lit("-"), mark)), found)


def _social(found: Column, key: str) -> Column:
    """Another possible social security number: area 001 to 899 but not 666, group from 01, serial from 0001."""
    area, group, serial = (F.element_at(F.split(found, "-"), k).cast("long") for k in (1, 2, 3))
    groups = F.lit(99 * 9999).cast("long")
    pair = _permute(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898).cast("long"), groups, key)
    return _once(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", p["a"] + F.when(p["a"] >= 665, 2).otherwise(1), F.floor(p["b"] / 9999) + 1, p["b"] % 9999 + 1))


def _address(found: Column, key: str) -> Column:
    a, b, c, d = (F.element_at(F.split(found, r"\."), k).cast("long") for k in (1, 2, 3, 4))
    size = F.lit(65536).cast("long")
    pair = _permute(a * 256 + b, c * 256 + d, size, size, key)
    return _once(pair, lambda p: F.concat_ws(".", *[
        part.cast("string") for half in (p["a"], p["b"]) for part in (F.floor(half / 256), half % 256)]))


def _pseudonym(found: Column, key: str) -> Column:
    """What stands for one match of ``ANY``; the match itself if it fails validation."""
    digits = F.regexp_replace(found, r"\D", "")
    hashed = F.sha2(F.concat(F.lit(key), F.lower(found)), 512)
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    # The country code or the leading zero stays, and the rest has one pseudonym in every spelling.
    dialled = F.when(found.startswith("+"), F.concat(F.lit("00"), digits)).otherwise(digits)
    kept = F.length(digits) - F.length(F.regexp_replace(dialled, f"^(?:00{COUNTRY_CODE}|0)", ""))
    phone = F.concat(F.substring(digits, F.lit(1), kept),
                     permute_digits(F.substring(digits, kept + 1, F.length(digits)), key))
    is_card = whole(CARD) & ((check_sum(digits) % 10 == 0) | ~whole(PHONE))
    return (F.when(found.contains("@"), F.concat(F.lit("u"), F.substring(hashed, 1, 12), F.lit("@mail.invalid")))
            .when(whole(DATE), _date(found, key))
            .when(whole(SOCIAL), _social(found, key))
            .when(whole(ADDRESS), _address(found, key))
            .when(whole(IBAN), _account(found, key))
            .when(is_card, _card(found, digits, key))
            .when(whole(PHONE), _fill(found, phone))
            .otherwise(F.substring(F.repeat(hashed, F.ceil(F.length(found) / 128).cast("int")), F.lit(1), F.length(found))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, secrets, dates, IP addresses, and social security, phone, card and account numbers.

    ``docs`` has a string column text; all other columns stay, and n_replaced is added: how
    many values the text had replaced. A null text stays null with 0; a text without personal
    data is unchanged to the last character. Rows are independent of each other.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    old, new = fresh_name("found", docs), fresh_name("pseudonyms", docs)
    text = F.col("text").cast("string")
    matches = F.when(text.rlike("[0-9=:@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    matched = docs.select(*others, text.alias("text"), F.coalesce(matches, F.array().cast("array<string>")).alias(old))
    named = matched.withColumn(new, F.transform(old, lambda m: _pseudonym(m, key)))
    joined = F.array_join(F.zip_with(F.split("text", ANY, -1), new, lambda part, n: F.concat(part, F.coalesce(n, F.lit("")))), "")
    replaced = F.size(F.filter(F.zip_with(old, new, lambda o, n: o != n), lambda changed: changed))
    return named.select(*others, F.when(F.size(old) > 0, joined).otherwise(F.col("text")).alias("text"), replaced.alias("n_replaced"))


def pseudonymised_documents_job(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """The ``documents`` table without personal data: doc_id, text, n_replaced.

    Give a secret ``key`` for real data; with the default anyone can undo the permutation.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, key)
