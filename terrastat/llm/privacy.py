"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything is Spark SQL functions. Patterns have no unbounded groups and don't start
in the middle of a run, so their cost grows with the length of the text only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.tables import free_name

LOCAL, DOMAIN = "A-Za-z0-9._%+-", "A-Za-z0-9-"
#: What proposes each kind; \x01 stands for a dot inside a host name.
PATTERNS = {
    "email": rf"(?:\G|(?<![\x01{LOCAL}]))[\x01{LOCAL}]++@[{DOMAIN}]++\x01[\x01{DOMAIN}]++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}",
}
#: Words nearby that speak for a kind.
CONTEXT = {
    "email": "mail|contact",
    "ip": "address|server|host",
    "card": "card|credit|visa|amex|carte|tarjeta|karte",
    "phone": "phone|call|fax|mobil|telefon|appel",
    "iban": "iban|bank|account|konto|compte|cuenta",
}
#: Characters on either side that count as nearby.
NEAR = 40
#: Score of a confirmed span; words nearby add NEARBY.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "short card": 0.3}
NEARBY, LEAST = 0.3, 0.5
LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def _given(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` has functions for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def totals_before(numbers: Column) -> Column:
    """For each element of an array of longs the sum of those before it, by way of sums of 64 elements."""
    size = F.lit(64)
    first = lambda i: i - i % size

    def starts(numbers: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(F.size(numbers) / size).cast("int"))
        return F.aggregate(
            F.transform(blocks, lambda b: _total(F.slice(numbers, b * size + 1, size))),
            F.array(F.lit(0).cast("long")),
            lambda done, more: F.array_append(done, F.element_at(done, -1) + more),
        )

    def sums(both: Column) -> Column:
        before = lambda _, i: F.get(both["starts"], F.floor(i / size).cast("int")) + _total(F.slice(both["numbers"], first(i) + 1, i % size))
        return F.transform(both["numbers"], before)

    return _given(numbers, lambda n: _given(F.struct(n.alias("numbers"), starts(n).alias("starts")), sums))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Whether the digits of a text have a right Luhn check digit."""
    digits = F.split(F.reverse(_digits(text)), "")
    doubled = F.array(*map(F.lit, LUHN_DOUBLED))
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")).cast("long"))
    return _total(values) % 10 == 0


def passes_mod_97(text: Column) -> Column:
    """Whether letters and digits make an account number with a right check sum."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    step = lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + c.cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(turned, F.lit(0).cast("long"), lambda rest, c: step(rest, c).cast("long")) == 1


def _confirmed(kind: str, found: Column) -> tuple[Column, Column]:
    """The part of a proposed text that the validators confirm, or null, and its score."""
    count = F.length(_digits(found))
    score = F.lit(SCORES[kind])
    if kind == "ip":
        return F.when(found.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.|$)){4}$"), found), score
    if kind == "card":
        return F.when(passes_luhn(found), found), F.when(count >= 16, score).otherwise(SCORES["short card"])
    if kind == "phone":
        return F.when(count.between(8, 15), found), score
    if kind == "iban":  # capitals that follow may have been taken along: the longest run of groups that passes
        groups = F.split(found, " ")
        cuts = F.transform(groups, lambda _, i: F.array_join(F.slice(groups, 1, i + 1), " "))
        right = F.filter(cuts, lambda c: (F.length(F.replace(c, F.lit(" "), F.lit(""))) >= 15) & passes_mod_97(c))
        return F.get(right, F.size(right) - 1), score
    return found, score


def _spans(kind: str, text: Column, found: Column) -> Column:
    """Confirmed spans of a kind, from the proposed texts and what lies between them."""
    def laid_out(between: Column) -> Column:
        sizes = F.zip_with(between, found, lambda b, f: (F.length(b) + F.coalesce(F.length(f), F.lit(0))).cast("long"))
        right = F.slice(between, 2, F.size(found))
        rows = F.arrays_zip(found.alias("found"), between.alias("left"), right.alias("right"), totals_before(sizes).alias("before"))
        return F.slice(rows, 1, F.size(found))

    def span(row: Column) -> Column:
        right, score = _confirmed(kind, row["found"])
        nearby = F.concat_ws(" ", F.right(row["left"], F.lit(NEAR)), F.left(row["right"], F.lit(NEAR)))
        start = row["before"] + F.length(row["left"])
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(right)).alias("end"),
            F.least(F.lit(1.0), score + F.when(F.lower(nearby).rlike(CONTEXT[kind]), NEARBY).otherwise(0.0)).alias("score"),
            (F.length(_digits(right)) if kind == "card" else F.lit(None).cast("int")).alias("digits"),
        )

    return F.filter(F.transform(_given(F.split(text, PATTERNS[kind], -1), laid_out), span), lambda s: s["end"].isNotNull() & (s["score"] >= LEAST))


def with_personal_data(docs: DataFrame, text: str = "text", result: str = "personal_data") -> DataFrame:
    """Add an array of the personal data in each whole text, by kind and then by place.

    Each element has ``kind`` (email, ip, card, phone, iban), ``start`` and ``end``
    (characters, end exclusive), ``score`` (up to 1) and, for cards, ``digits``.
    Card numbers of 16 to 19 digits always count if their check digit is right;
    those of 13 to 15 only beside words that speak of cards. A null or empty text
    has an empty array. ``result`` replaces a column of that name.
    """
    held = free_name(docs, "proposed")
    whole = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), "\x01", "\x02")
    dotted = F.regexp_replace(whole, rf"(?<=[{DOMAIN}])\.(?=[{DOMAIN}])", "\x01")
    texts = {"email": F.when(whole.contains("@"), dotted).otherwise(""), "phone": F.when(whole.contains("+"), whole).otherwise("")}
    proposed = docs.withColumn(held, F.struct(*(texts.get(k, whole).alias(k) for k in ("email", "phone"))))
    read = lambda kind: F.col(held)[kind] if kind in texts else whole
    found = free_name(proposed, "found")
    proposed = proposed.withColumn(
        found, F.struct(*(F.regexp_extract_all(read(k), F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()))
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double,digits:int>>")
    kinds = (F.when(F.size(F.col(found)[k]) > 0, _spans(k, read(k), F.col(found)[k])).otherwise(none) for k in PATTERNS)
    return proposed.withColumn(result, F.concat(*kinds)).drop(held, found)
