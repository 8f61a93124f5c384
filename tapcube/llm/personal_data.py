"""Personal data in texts, with built-in column functions only.

Regular expressions propose spans, checksums confirm card and account numbers,
and words just before a span raise its score.  Patterns use possessive
quantifiers and start only where a run of their characters starts, which keeps
them linear on very long texts and still finds the leftmost matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import table, text_or_empty

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_MAILBOX = "[A-Za-z0-9._%+-]"
#: Countries by the length of their account numbers, which tells where a number ends and the next word begins.
_ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH CR HR LI LV",
    22: "BG BH DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in _ACCOUNT_COUNTRIES.items())

#: Kinds in the order in which spans that start together are listed.
PATTERNS = {
    "email": rf"(?:(?<!{_MAILBOX})|\G){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # the whole run of digits, with single separators, has 12 to 19 of them
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT})(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+",
}
BASE_KINDS = ("email", "ip", "card", "phone")

#: Words that make a span of the kind more likely when they stand just before it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mailto|contact|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
    "iban": r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b",
    "secret": r"(?i)(token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s*[:=]\s*[\"']?$",
}
#: Characters before a span that are searched for such words.
NEARBY = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    numbers = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d: d.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97, its first four characters moved last."""
    compact = F.regexp_replace(account, r"\x20", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(moved, "(?!^)(?!$)"), F.lit(0), step) == 1


def _confirmed(kind: str, value: Column, near: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return luhn_valid(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return mod97_valid(value)
    if kind == "secret":
        return near.rlike(CONTEXT["secret"])
    return F.lit(True)


def _spans(kind: str, order: int, text: Column) -> Column:
    """Confirmed spans of one kind: an array of (start, kind_order, end, kind, value, score)."""
    pattern = F.lit(PATTERNS[kind])
    # what lies between the matches gives their places: lengths add up to offsets
    parts = F.zip_with(
        F.split(text, PATTERNS[kind], -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda before, value: F.struct(before.alias("before"), value.alias("value")),
    )
    nothing = F.struct(
        F.lit(0).alias("at"),
        F.expr("cast(array() as array<struct<start:int,kind_order:int,end:int,kind:string,value:string,near:string>>)").alias("found"),
    )

    def add(held: Column, part: Column) -> Column:
        start = held["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        near = F.right(part["before"], F.lit(NEARBY))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
            F.lit(kind).alias("kind"), part["value"].alias("value"), near.alias("near"),
        )
        keep = part["value"].isNotNull() & _confirmed(kind, part["value"], near)
        return F.struct(end.alias("at"), F.when(keep, F.concat(held["found"], F.array(span))).otherwise(held["found"]).alias("found"))

    checked = 0.3 if kind in ("ip", "card", "iban") else 0.1
    scored = F.transform(
        F.aggregate(parts, nothing, add, lambda held: held["found"]),
        lambda s: F.struct(
            s["start"], s["kind_order"], s["end"], s["kind"], s["value"],
            (F.lit(0.5 + checked) + F.when(s["near"].rlike(CONTEXT[kind]), 0.2).otherwise(0.0)).alias("score"),
        ),
    )
    return F.when(text.rlike(PATTERNS[kind]), scored)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Finds e-mail and IP addresses, card and phone numbers, and besides these
    account numbers (``iban``) and credentials (``secret``).  Offsets count code
    points and ends are exclusive.  Spans of one kind never overlap; spans of
    different kinds may.  A null text is the empty text: no spans.  Repeated
    rows each get their own result, other columns are ignored.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the first
    four kinds' spans), spans (all, as text) and findings (all, with the value
    and a score from 0 to 1).
    """
    text = F.col("text")
    kinds = {k: F.coalesce(F.col(f"of_{k}"), F.array().cast(_SPAN_ARRAY)) for k in PATTERNS}
    found = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id", *[_spans(k, i, text).alias(f"of_{k}") for i, k in enumerate(PATTERNS)]
    )
    base = F.array_sort(F.concat(*[kinds[k] for k in BASE_KINDS]))
    every = F.array_sort(F.concat(*kinds.values()))
    return found.select(
        "doc_id",
        *[F.size(kinds[k]).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(every).alias("spans"),
        F.transform(every, lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"], s["score"])).alias("findings"),
    )


_SPAN_ARRAY = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string,score:double>>"


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(table(spark, sf_dir, "documents"))
