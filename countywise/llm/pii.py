"""Personal data in text: patterns propose spans, checksums confirm them, context scores them.

Everything is a Spark SQL expression. Positions come from splitting a text at the same
pattern that finds the matches: the pieces between matches give each match's start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap pattern that every text with a match contains; ``score`` is a
    confirmed span's score without context; ``context`` lists words that raise it halfway to one.
    """

    name: str
    pattern: str
    hint: str
    score: float
    context: str


#: Countries by the length of their account numbers, country code and check digits included.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country's are; other countries' of any length."""

    def rest(length: int) -> str:
        groups, last = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{last}}}" if last else "")

    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, codes in IBAN_COUNTRIES.items()]
    every = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    other = rf"(?!{every})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


# The look-behinds and possessive quantifiers only keep the search linear: a match may start
# where a run of its first characters starts, or where the match before it ended.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]",
        0.9,
        "mail|contact|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        0.6,
        "ip|host|server|address|login",
    ),
    Kind("card", r"[0-9]++(?:[ -][0-9]++)*+", r"[0-9][ -]?[0-9][ -]?[0-9]", 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|tel|call|mobile|fax|ruf"),
    Kind(
        "iban",
        iban_pattern(),
        r"[A-Z]{2}[0-9]{2}",
        0.8,
        "iban|bank|account|konto|compte|cuenta",
    ),
    # random-looking strings are mostly harmless (checksums, file names): only context makes them a secret
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}",
        r"[A-Za-z0-9_+/-]{16}",
        0.3,
        r"(?:[a-z0-9]+[_-])*(?:secret|token|passw|pwd|credential|auth|bearer|api[ _-]?key|(?:access|private)[ _-]?key|key[\"' ]*[=:])",
    ),
)

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
CONTEXT_CHARS = 40
PART_SPANS = 256


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(number)

    def value(i: Column) -> Column:
        digit = backwards.substr(i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    values = F.transform(F.sequence(F.lit(1), F.char_length(number)), value)
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number has valid check digits (remainder 1)."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    values = F.transform(
        F.filter(F.split(turned, ""), lambda c: c != ""),
        lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1,
    )
    left = F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return left == 1


def confirmed(kind: str, match: Column) -> Column:
    """The check a match of ``kind`` must pass to count."""
    n = F.char_length(digits(match))
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(n.between(16, 19), passes_luhn(digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(8, 15)
    if kind == "iban":
        return passes_mod97(match)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


SPAN = "array<struct<kind:string,start:int,end:int,text:string,score:double>>"


def totals_before(numbers: Column) -> Column:
    """The sum of all numbers before each element of an array.

    Totals are gathered in parts: adding to an array copies it, and long texts hold many.
    """

    def running(values: Column, first: Column) -> Column:
        every = F.aggregate(values, F.array(first), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(every, F.lit(1), F.size(values))

    def in_parts(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(PART_SPANS))
        return F.transform(starts, lambda at: F.slice(numbers, at, F.lit(PART_SPANS)))

    def joined(parts: Column) -> Column:
        sums = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, x: total + x))
        return F.flatten(F.zip_with(parts, running(sums, F.lit(0)), running))

    # each array is bound to a variable, so that it is made once and not once per part
    return F.transform(F.transform(F.array(numbers), in_parts), joined)[0]


def spans_of(text: Column, kind: Kind) -> Column:
    """All confirmed spans of one kind, leftmost first and not overlapping."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))
    before = totals_before(F.zip_with(gaps, found, lambda gap, match: F.char_length(gap) + F.char_length(match)))

    def place(piece: Column) -> Column:
        start = piece["before"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["match"])
        return F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("text"))

    placed = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match"), before.alias("before")), place)
    kept = F.filter(placed, lambda s: confirmed(kind.name, s["text"]))

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.concat(text.substr(first + 1, s["start"] - first), text.substr(s["end"] + 1, F.lit(CONTEXT_CHARS))))
        score = F.when(near.rlike(rf"\b(?:{kind.context})"), (1 + kind.score) / 2).otherwise(kind.score)
        return F.struct(F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"), score.cast("double").alias("score"))

    return F.when(text.rlike(kind.hint), F.transform(kept, scored)).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Personal data of every document: ``doc_id`` and ``spans``.

    ``spans`` holds kind, start, end (code points, end exclusive), text and score of each
    confirmed span, by kind in the order of ``KINDS`` and then by start. NULL and empty
    texts give an empty list. Columns beside ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    every = F.concat(*[spans_of(text, kind) for kind in KINDS])
    return docs.select("doc_id", F.filter(every, lambda s: s["score"] >= min_score).alias("spans"))
