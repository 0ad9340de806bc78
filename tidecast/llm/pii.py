"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything here is column expressions, so it runs inside the JVM. Offsets count characters (code points),
ends are exclusive. The patterns start where a run of their characters starts or where the last match
ended, and take runs without giving characters back: the matches are those of the plain patterns, and the
time stays in proportion to the text, however long its runs are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters on each side of a span in which context words count, and what such a word adds.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always(value: Column) -> Column:
    return F.lit(True)


def luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second one from the right counts double, less 9 above 9."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters last and letters from 10 on."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    return F.aggregate(
        moved, F.lit(0),
        lambda rest, c: F.when(F.ascii(c) > 57, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97),
    ) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match of ``pattern`` is kept when ``valid`` holds and its score, ``score`` plus a bonus for a
    ``context`` word nearby, reaches MIN_SCORE. A text without ``hint`` cannot hold the kind.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""


_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

EMAIL = Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             _always, 0.9, "mail|contact|write", "@")
IP = Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
          lambda v: v.rlike(rf"^{_PART}(\.{_PART}){{3}}$"), 0.6, "host|server|address", ".")
CARD = Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
            luhn, 0.8, "card|visa|credit|payment")
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
             lambda v: F.length(_digits(v)).between(8, 15), 0.7, "phone|call|mobile", "+")
IBAN = Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
            mod97, 0.8, "iban|bank|account")
NATIONAL_ID = Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
                   _always, 0.3, "ssn|social security|tax id|national id", "-")
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE_KINDS, IBAN, NATIONAL_ID)

_SPANS = "array<struct<kind:string,start:int,end:int,score:double,value:string>>"


def _starts(gaps: Column, values: Column) -> Column:
    """Where each match starts: after all gaps up to it and all matches before it."""
    sizes = F.arrays_zip(gaps.alias("gap"), values.alias("size"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(
        F.slice(sizes, 1, F.size(values)), zero,
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + s["size"]).alias("at"), F.concat(a["starts"], F.array(a["at"] + s["gap"])).alias("starts")),
        lambda a: a["starts"],
    )


def _spans(text: Column, values: Column, kind: Kind) -> Column:
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)

    def span(value: Column, start: Column) -> Column:
        end = start + F.length(value)
        before = F.substr(text, F.greatest(start - CONTEXT_CHARS + 1, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS)))
        near = F.lower(F.concat(before, F.lit(" "), F.substr(text, end + 1, F.lit(CONTEXT_CHARS))))
        bonus = F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        F.least(F.lit(1.0), kind.score + bonus).alias("score"), value.alias("value"))

    found = F.zip_with(values, _starts(gaps, F.transform(values, F.length)), span)
    kept = F.filter(found, lambda s: (s["score"] >= MIN_SCORE) & kind.valid(s["value"]))
    return F.when(F.size(values) > 0, kept.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Add ``spans``: an array of (kind, start, end, score, value), by kind as listed, then by start.

    Matches of one kind never overlap; those of different kinds may. Null and empty texts have an empty
    array. An input column named ``spans`` is replaced; all other columns and all rows stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = [
        (F.when(F.contains(text, F.lit(k.hint)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
         .otherwise(F.array().cast("array<string>"))).alias(k.name)
        for k in kinds
    ]
    found = docs.drop("spans").select(F.struct("*").alias("row"), F.struct(*matches).alias("found"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    return found.select("row.*", F.concat(*[_spans(text, F.col("found")[k.name], k) for k in kinds]).alias("spans"))
