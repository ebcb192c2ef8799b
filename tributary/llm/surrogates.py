"""Surrogates for personal data.

Every person, address or number found in the texts is replaced by an invented
one of the same kind and form, derived from a secret key.  The same entity gets
the same surrogate everywhere, however it is written; two entities never share
one, and no surrogate is an entity of the corpus.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, key_columns
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

MEN = r"Mr|Herrn?|Monsieur|Señor|Sr|господин[ау]?"
WOMEN = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпож[аеу]"
# Keys and digests: long, with both digits and letters.
HEX = r"(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}+"
# A value with a digit that is assigned to a telling name, such as token = "...".
ASSIGNED = (
    r"(?<![\w+/.~-])(?=[\w+/.~-]{8})(?=[^\W\d]*+(?:[+/.~-]++[^\W\d]*+)*+\d)"
    r"(?<=(?i:token|secret|passw(?:or)?d|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key)[\"']?\s{0,2}[:=]\s{0,2}[\"']?)"
    r"[\w+/~-]++(?:\.[\w+/~-]++)*+=*+(?![(\[])"
)
# Java patterns by kind, in order of precedence.  Possessive runs and look-behinds
# keep a failed match from being tried again inside the same word.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",
    "secret": rf"\b(?:(?:AKIA|ASIA)[0-9A-Z]{{16}}|{HEX})\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}\b"
             # Behind a country code, digits in any groups; but no card number and no decimal fraction.
             r"|(?<![\w+.,-])(?:\+|00(?!\d{7}|\d\d(?:[ -]\d{4}){3}\b))"
             r"(?!\d\.\d++(?![ ./-]?\d))[1-9](?:[ ./-]?(?:\(\d{1,4}\)|\d)){6,14}+(?!\w|[.,]\d)",
    "number": r"(?<![\w.,-])(?:\d{3}-\d{2}-\d{4}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{9,19})(?![\w-]|[.,]\d)",
    "man": rf"\b(?:{MEN})\b\.? \p{{Lu}}[\p{{L}}'’-]++(?: \p{{Lu}}[\p{{L}}'’-]++)?",
    "woman": rf"\b(?:{WOMEN})\b\.? \p{{Lu}}[\p{{L}}'’-]++(?: \p{{Lu}}[\p{{L}}'’-]++)?",
}
ANY = "(?U)(?:" + "|".join([*PATTERNS.values(), ASSIGNED]) + ")"
# What any of them needs.  It is quick to look for, and most texts have none.
HINT = rf"[@\p{{Nd}}]|(?<!\p{{L}})(?:{MEN}|{WOMEN})\.? \p{{Lu}}"
TITLE = rf"(?U)^(?:{MEN}|{WOMEN})\b\.? "

# The decimal digits of all scripts, each script's from 0 to 9.
DIGITS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")

# Given names by kind and script, and syllables that family names are made of.
GIVEN = {
    ("man", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo"],
    ("woman", "latin"): ["Alma", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena"],
    ("man", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Максим"],
    ("woman", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Мария"],
}
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "lu", "ha"],
    "cyrillic": ["ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе", "лу", "ха"],
}


def kind_of(surface: Column) -> Column:
    """The kind of what :data:`ANY` found.  What matches none by itself was
    found by the name before it, and is a secret."""
    found = F.lit("secret")
    for kind, pattern in reversed(PATTERNS.items()):
        found = F.when(surface.rlike(f"(?U)^(?:{pattern})$"), kind).otherwise(found)
    return found


def digit_like(c: Column, value: Column) -> Column:
    """The digit ``value`` (0 to 9) in the script of the digit ``c``."""
    at = F.position(c, F.lit(DIGITS)) - 1
    return F.substring(F.lit(DIGITS), at - F.pmod(at, F.lit(10)) + value.cast("int") + 1, F.lit(1))


def canonical(kind: Column, surface: Column) -> Column:
    """What is equal for all ways to write an entity."""
    digits = F.translate(F.regexp_replace(surface, r"\P{Nd}", ""), DIGITS, "0123456789" * (len(DIGITS) // 10))
    return (
        F.when(kind.isin("phone", "number"), digits)
        .when(kind == "email", F.lower(surface))
        .when(kind.isin("man", "woman"), F.regexp_replace(surface, TITLE, ""))
        .otherwise(surface)
    )


# Numbers with so many digits are payment cards or nobody's.
CARD_DIGITS = 12


def is_card(digits: Column) -> Column:
    """Whether a number has the length, issuer and check digit of a card."""
    return (F.length(digits) >= CARD_DIGITS) & digits.rlike("^[2-6]") & F.call_function("luhn_check", digits)


def with_check_digit(digits: Column) -> Column:
    """``digits`` with the last one set so that the card's checksum holds."""
    valid = lambda head: lambda digit: F.call_function("luhn_check", F.concat(head, digit))
    last = lambda head: F.get(F.filter(F.array(*map(F.lit, "0123456789")), valid(head)), F.lit(0))
    heads = F.array(F.regexp_replace(digits, ".$", ""))
    return F.get(F.transform(heads, lambda head: F.concat(head, last(head))), F.lit(0))


def _hash_at(i: Column, *parts: Column) -> Column:
    """A nonnegative number drawn from ``digest`` for place ``i``."""
    return F.pmod(F.xxhash64("digest", i, *parts), F.lit(1 << 40))


def reshaped(value: Column, letters: int = 26) -> Column:
    """``value`` with each digit and letter drawn anew from its own class, of
    which the first ``letters`` are used."""

    def drawn(c: Column, i: Column) -> Column:
        h = _hash_at(i)
        letter = lambda first: F.char(F.pmod(h, F.lit(letters)) + ord(first))
        return (
            F.when(c.rlike(r"\p{Nd}"), digit_like(c, F.pmod(h, F.lit(10))))
            .when(c.rlike("[A-Z]"), letter("A"))
            .when(c.rlike(r"(?U)\p{L}"), letter("a"))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def invented(kind: Column, entity: Column, attempt: Column) -> Column:
    """The surrogate's canonical form, from the column ``digest``."""
    top = F.regexp_extract(entity, r"\.[^.]*$", 0)
    body = F.expr("left(entity, length(entity) - length(regexp_extract(entity, '[.][^.]*$', 0)))")
    # Short addresses and passwords run out of others of their length: later attempts grow.
    extra = F.repeat(F.lit("x"), F.greatest(attempt - 2, F.lit(0)).cast("int"))
    octets = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (1 + F.pmod(_hash_at(i), F.lit(254))).cast("string")), ".")

    def name(who: str, script: str) -> Column:
        pick = lambda values, i: F.get(F.array(*map(F.lit, values)), F.pmod(_hash_at(i), F.lit(len(values))).cast("int"))
        places = F.sequence(F.lit(1), F.lit(4) + attempt.cast("int"))
        family = F.initcap(F.array_join(F.transform(places, lambda i: pick(SYLLABLES[script], i)), ""))
        given = pick(GIVEN[who, script], F.lit(0))
        return F.when(entity.contains(" "), F.concat_ws(" ", given, family)).otherwise(family)

    cyrillic = entity.rlike(r"\p{IsCyrillic}")
    # The first digit tells a card's issuer or a country, and stays.
    number = F.concat(F.substring(entity, 1, 1), reshaped(F.expr("substring(entity, 2)")))
    return (
        F.when(kind == "ip", octets)
        .when(entity.rlike("^(?:AKIA|ASIA)[0-9A-Z]{16}$"),
              F.concat(F.substring(entity, 1, 4), reshaped(F.expr("substring(entity, 5)"))))
        .when((kind == "secret") & entity.rlike(f"^{HEX}$"), reshaped(entity, 6))
        .when(kind == "secret", reshaped(F.concat(extra, entity)))
        .when(kind == "email", F.concat(reshaped(F.concat(extra, body)), top))
        .when((kind == "man") & cyrillic, name("man", "cyrillic"))
        .when(kind == "man", name("man", "latin"))
        .when((kind == "woman") & cyrillic, name("woman", "cyrillic"))
        .when(kind == "woman", name("woman", "latin"))
        .when((kind == "number") & is_card(entity), with_check_digit(number))
        .otherwise(number)
    )


def assigned(entities: DataFrame, key: str, rounds: int = 50) -> DataFrame:
    """``kind``, ``entity`` and its ``surrogate`` for distinct entities.  Those
    that meet another's surrogate, or draw a real entity, draw again; the one
    that drew first keeps it."""
    pending = entities.withColumn("attempt", F.lit(0))
    real = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    for _ in range(rounds):
        digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "entity", F.col("attempt").cast("string")), 256)
        drawn = staged(pending.withColumn("digest", digest).withColumn(
            "surrogate", invented(F.col("kind"), F.col("entity"), F.col("attempt"))).drop("digest"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "entity")).alias("first"))
        judged = staged(
            drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
            .withColumn("again", (F.col("first.entity") != F.col("entity")) | F.coalesce("real", F.lit(False)))
            .drop("first", "real")
        )
        if judged.filter("again").isEmpty():
            return judged.select("kind", "entity", "surrogate")
        pending = judged.select("kind", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise RuntimeError(f"surrogates still collide after {rounds} rounds")


def poured(kind: Column, surface: Column, surrogate: Column) -> Column:
    """``surrogate`` written as ``surface`` is: with its separators, script of
    digits, title and capitals."""
    place = lambda i: F.length(F.regexp_replace(F.substring(surface, F.lit(1), i + 1), r"\P{Nd}", ""))
    digit = lambda c, i: F.when(c.rlike(r"\p{Nd}"), digit_like(c, F.substring(surrogate, place(i), F.lit(1)))).otherwise(c)
    digits = F.array_join(F.transform(F.split(surface, ""), digit), "")
    return (
        F.when(kind.isin("phone", "number"), digits)
        .when(kind.isin("man", "woman"), F.concat(F.regexp_extract(surface, TITLE, 0), surrogate))
        .when((kind == "email") & (surface == F.upper(surface)), F.upper(surrogate))
        .otherwise(surrogate)
    )


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``n_replaced``,
    the number of places.  Long numbers count as cards only if their issuer and
    check digit are valid, and so are those of the surrogates; others stay.

    ``key`` must be secret: whoever has it can tell whether a surrogate stands
    for a given entity.  All other text, nulls and empty texts stay as they
    are; so do rows and columns, repeated ones included.
    """
    text = F.col("text")
    personal = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    found = (
        docs.filter(personal).select(*key_columns(), text).dropDuplicates(list(KEY))
        .select(*KEY, F.posexplode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("place", "surface"))
    )
    found = staged(found)
    forms = found.select("surface").distinct().withColumn("kind", kind_of(F.col("surface")))
    forms = staged(forms.withColumn("entity", canonical(F.col("kind"), F.col("surface"))))
    impersonal = (F.col("kind") == "number") & (F.length("entity") >= CARD_DIGITS) & ~is_card(F.col("entity"))
    names = assigned(forms.filter(~impersonal).select("kind", "entity").distinct(), key)
    replaced = F.col("surrogate").isNotNull()
    written = staged(forms.join(names, ["kind", "entity"], "left").select(
        "surface", replaced.alias("replaced"),
        F.when(replaced, poured(F.col("kind"), F.col("surface"), F.col("surrogate"))).otherwise(F.col("surface")).alias("written")))
    by_text = found.join(written, "surface").groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("place", "written", "replaced"))).alias("_written"))
    gaps = F.split(text, ANY, -1)
    whole = F.transform(gaps, lambda gap, i: F.concat(gap, F.coalesce(F.get(F.col("_written"), i)["written"], F.lit(""))))
    kept = [c for c in docs.columns if c != "n_replaced"]
    named = docs.select(*kept, F.struct(*key_columns()).alias("_row"))
    changed = named.filter(personal).join(by_text.select(F.struct(*KEY).alias("_row"), "_written"), "_row").select(
        *[F.array_join(whole, "").alias("text") if c == "text" else F.col(c) for c in kept],
        F.size(F.filter("_written", lambda w: w["replaced"])).alias("n_replaced"))
    same = docs.filter(~personal).select(*kept, F.lit(0).alias("n_replaced"))
    return same.unionByName(changed)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str = "change me") -> DataFrame:
    """All documents with personal data replaced."""
    return with_surrogates(read_table(spark, tables_dir, "documents"), key)
