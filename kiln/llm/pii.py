"""Surrogates for personal data and secrets in texts.

E-mail addresses, phone and card numbers, social security numbers, IP
addresses, secrets in assignments, access keys and titled names are replaced by
invented values of the same type and format. A surrogate depends only on a
secret key and the entity, so every mention of an entity gets the same one, in
any document and in any notation (case of addresses, separators of numbers).
Names keep their title, gender and script; given and family name are drawn
apart, so that a person named with and without the given name stays one.
Sixteen digits count as a card number only if their check digit is right.

Two entities could draw the same surrogate, or one that is a real entity of the
corpus. All distinct entities are checked for this, and the later one draws
again until every entity has its own. Where a form offers too few values, as a
masked password does, later draws are longer or made of letters. Such redraws are few; they are
looked up by the digest of the text, and the rest is computed in place.

Everything is a Spark expression: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.files import write_table

TITLES = {
    "m": "Mr|Herr|Monsieur|Señor|Sr|г-н|господин",
    "f": "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|г-жа|госпожа",
}
# Parts that invented names are made of: given names by script and gender, then syllables of family names.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Karl Leon Martin Oscar Paul Simon Victor".split(),
    ("latin", "f"): "Alma Bianca Clara Diana Emma Flora Helena Irene Julia Karin Laura Marta Nina Olga Paula Vera".split(),
    ("cyrillic", "m"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий".split(),
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Софья Юлия".split(),
}
SYLLABLES = {
    "latin": "ba de fi go hu ka le mi no ru sa te vi wo xa zu".split(),
    "cyrillic": "ба де фи го ху ка ле ми но ру са те ви во ша зу".split(),
}
NAME = r"\p{Lu}[\p{L}'-]+"
SECRET_KEY = "(?i:token|secret|password|passwd|api_key|apikey)"
HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": rf"(?<=[\"'])(?<={SECRET_KEY}[\"']?\s{{0,2}}[=:]\s{{0,2}}[\"'])[^\"'\s]{{6,}}+",
    # Without quotes a value needs a digit, or prose after a colon would count.
    "bare secret": rf"(?<=[=:]\s{{0,2}})(?<={SECRET_KEY}\s{{0,2}}[=:]\s{{0,2}})(?=[^\s\d\"',;]*+\d)[^\s\"',;]{{6,}}+",
    "key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ipv6": rf"(?<![\w:])(?=[A-Fa-f:]*+\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    "card": r"(?<![\d-])\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{4}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "phone abroad": r"(?<![\d+])\+\d{1,3}+(?:[ .-]?(?:\(\d{1,4}\)|\d{2,9}+)){2,5}+(?!\d)",
    "name": rf"(?<!\p{{L}})(?:{TITLES['m']}|{TITLES['f']})\.? {NAME}(?: {NAME})?",
}
# Entities start after anything but a letter a-z, numbers also after one. This is tried first: it rules out most places at little cost.
_ENTITY = rf"(?>(?<![A-Za-z])|(?=[\d+(]))(?:{'|'.join(PATTERNS.values())})"
TITLE = rf"^(?:{TITLES['m']}|{TITLES['f']})\.? "


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _luhn_sum(digits: Column) -> Column:
    """Sum of the digits by Luhn's rule, every other one doubled from the first; a multiple of ten for a card number."""
    weigh = lambda d, i: let(d.cast("int") * (2 - i % 2), lambda n: F.when(n > 9, n - 9).otherwise(n))
    return F.aggregate(F.transform(F.split(digits, ""), weigh), F.lit(0), lambda a, n: a + n)


def entity_kind(entity: Column) -> Column:
    """Type of a found entity, from its form alone; ``none`` for sixteen digits that are no card number."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (
        F.when(entity.rlike(TITLE), "name").when(entity.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"), "email")
        .when(entity.rlike(r"^(?:AKIA|ASIA)[A-Z0-9]{16}$"), "key").when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "ssn")
        .when(entity.rlike(r"^\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}$"), F.when(_luhn_sum(digits) % 10 == 0, "card").otherwise("none"))
        .when(entity.rlike(r"^[+(]?\d[\d ().+-]*$") & F.length(digits).between(8, 15), "phone")
        .when(entity.rlike(r"^[0-9A-Fa-f:]*:[0-9A-Fa-f]*:[0-9A-Fa-f:]*$"), "ipv6").otherwise("secret")
    )


def canonical(entity: Column, kind: Column) -> Column:
    """What all notations of an entity have in common."""
    digits = F.regexp_replace(entity, r"\D", "")
    national = F.regexp_replace(entity, r"^\+\d{1,3}[ .-]|\D", "")
    gender = F.when(entity.rlike(rf"^(?:{TITLES['f']})\.? "), "f").otherwise("m")
    return (
        F.when(kind.isin("email", "ipv6"), F.lower(entity)).when(kind.isin("card", "ssn"), digits).when(kind == "phone", F.right(national, F.lit(10)))
        .when(kind == "name", F.concat(gender, F.lit(" "), F.regexp_replace(entity, TITLE, ""))).otherwise(entity)
    )


def drawn_parts(kind: Column, known: Column) -> Column:
    """What is drawn for an entity, as ``kind`` and ``known``: names draw a family name and, if they hold one, a given name."""
    part = lambda kind, known: F.struct(kind.alias("kind"), known.alias("known"))
    family = part(F.lit("family"), F.substring_index(known, " ", -1))
    name = F.when(known.rlike(r"^. \S+ "), F.array(family, part(F.lit("given"), known))).otherwise(F.array(family))
    return F.when(kind == "name", name).when(kind != "none", F.array(part(kind, known))).otherwise(F.array().cast("array<struct<kind:string,known:string>>"))


def _number(digest: Column, at: Column | int) -> Column:
    """Byte ``at`` of a hex digest, from its start again after the end."""
    at = at if isinstance(at, Column) else F.lit(at)
    return F.conv(F.substr(digest, at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _in_shape(text: Column, digest: Column, span: Column) -> Column:
    """``text`` with every digit and letter drawn anew: digits stay digits and case stays; letters are among the first ``span``."""

    def draw(c: Column, i: Column) -> Column:
        n = _number(digest, i)
        return (F.when(c.rlike("[0-9]"), (n % 10).cast("string")).when(c.rlike("[A-Z]"), F.char(n % span + 65))
                .when(c.rlike(r"\p{L}"), F.char(n % span + 97)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _digits(digest: Column, count: int) -> Column:
    """Digits 1 to 9."""
    return F.concat(*[(_number(digest, i) % 9 + 1).cast("string") for i in range(count)])


def _with_check_digit(digits: Column) -> Column:
    """Fifteen digits and the sixteenth that card numbers end with."""
    return F.concat(digits, let(_luhn_sum(digits), lambda t: ((10 - t % 10) % 10).cast("string")))


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), number % len(choices) + 1)


def _syllables(script: str, digest: Column, count: Column) -> Column:
    return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(SYLLABLES[script], _number(digest, i))), ""))


def _name_part(e: Column) -> Column:
    """A family name without its ending, or a given name. Later draws are longer and no longer from the list."""
    more, female, made = F.least(e["attempt"] * 2, F.lit(20)), F.left(e["known"], F.lit(1)) == "f", {}
    for script in SYLLABLES:
        usual = F.when(female, _pick(GIVEN[script, "f"], _number(e["digest"], 0))).otherwise(_pick(GIVEN[script, "m"], _number(e["digest"], 0)))
        given = F.when(e["attempt"] == 0, usual).otherwise(F.concat(_syllables(script, e["digest"], more), F.when(female, usual.substr(-1, 1)).otherwise("")))
        made[script] = F.when(e["kind"] == "given", given).otherwise(_syllables(script, e["digest"], more + 5))
    return F.when(e["known"].rlike(r"\p{IsCyrillic}"), made["cyrillic"]).otherwise(made["latin"])


def surrogate(kind: Column, known: Column, attempt: Column, secret: str) -> Column:
    """The invented counterpart of what :func:`drawn_parts` names."""
    keyed = lambda *parts: F.sha2(F.concat_ws("|", F.lit(secret), *parts), 512)
    bound = F.struct(
        kind.alias("kind"), known.alias("known"), attempt.alias("attempt"), keyed(kind, known, attempt.cast("string")).alias("digest"),
        F.when(known.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 6).otherwise(26).alias("span"))
    letters = lambda hex_: F.translate(hex_, "0123456789abcdef", "bcdfghjklmnprstv")

    def draw(e: Column) -> Column:
        kind, known, digest = e["kind"], e["known"], e["digest"]
        host = F.concat(letters(F.left(keyed(F.substring_index(known, "@", -1)), F.lit(8))), F.lit(".example"))
        more = F.when(e["attempt"] > 0, letters(F.right(digest, F.lit(8)))).otherwise("")  # short addresses run out
        octets = F.concat_ws(".", (_number(digest, 0) % 16 + 240).cast("string"), *[_number(digest, i).cast("string") for i in (1, 2, 3)])
        groups = F.concat_ws(":", F.lit("2001"), F.lit("db8"), *[F.substring(digest, 4 * i + 1, 4) for i in range(6)])
        spent = e["attempt"] > F.when(kind == "secret", 2).otherwise(16)  # so many draws fail only where a form has no values left
        return (
            F.when(kind.isin("family", "given"), _name_part(e))
            .when(kind == "email", F.concat(_in_shape(F.substring_index(known, "@", 1), digest, F.lit(26)), more, F.lit("@"), host))
            .when(spent, letters(F.left(digest, F.greatest(F.length(known), F.lit(8)))))
            .when(kind == "ip", octets).when(kind == "ipv6", groups).when(kind == "card", let(F.concat(F.left(known, F.lit(1)), _digits(digest, 14)), _with_check_digit))
            .when(kind == "ssn", F.concat(F.lit("9"), _digits(digest, 8))).when(kind == "phone", F.left(_digits(digest, 10), F.length(known)))
            .when(kind == "key", F.concat(F.left(known, F.lit(4)), _in_shape(F.substr(known, F.lit(5)), digest, F.lit(26))))
            .otherwise(_in_shape(known, digest, e["span"]))
        )

    return let(bound, draw)


def in_notation(entity: Column, kind: Column, known: Column, drawn: Column) -> Column:
    """An entity's drawn parts written as the entity was: separators, country code, title and gender stay."""
    digits_from = lambda i: F.length(F.regexp_replace(F.substr(entity, i + 1), r"\D", ""))  # this digit and those after it
    place = lambda i: F.length(drawn[0]) - digits_from(i) + 1
    fill = F.transform(F.split(entity, ""), lambda c, i: F.when(c.rlike("[0-9]") & (place(i) > 0), F.substr(drawn[0], place(i), F.lit(1))).otherwise(c))
    ending = F.when(known.rlike(r"\p{IsCyrillic}"), F.when(F.left(known, F.lit(1)) == "f", "ва").otherwise("в")).otherwise("")
    given = F.when(F.size(drawn) > 1, F.concat(F.get(drawn, 1), F.lit(" "))).otherwise("")
    return (
        F.when(kind == "none", entity).when(kind.isin("card", "ssn", "phone"), F.array_join(fill, ""))
        .when(kind == "name", F.concat(F.regexp_extract(entity, TITLE, 0), given, drawn[0], ending)).otherwise(drawn[0])
    )


def _mentions(text: Column) -> Column:
    """``entity``, ``kind`` and ``known`` of every mention, in order."""
    found = F.regexp_extract_all(text, F.lit(_ENTITY), F.lit(0))
    typed = F.transform(found, lambda e: F.struct(e.alias("entity"), entity_kind(e).alias("kind")))
    return F.transform(typed, lambda m: F.struct(m["entity"], m["kind"], canonical(m["entity"], m["kind"]).alias("known")))


def redraws(parts: DataFrame, secret: str) -> DataFrame:
    """Drawn parts (``kind``, ``known``) whose first surrogate is taken, with the ``attempt`` that is theirs alone."""
    spark, kind, known = parts.sparkSession, F.col("kind"), F.col("known")
    # Families are compared without the ending that gender adds. A given name has to be new in its family only.
    stem = F.when((kind == "family") & known.rlike(r"\p{IsCyrillic}"), F.regexp_replace(known, "ва?$", "")).otherwise(known)
    real = parts.where(kind != "given").select("kind", stem.alias("drawn"), F.lit(True).alias("_real")).distinct()
    state = parts.withColumn("attempt", F.lit(0))
    while True:
        new = surrogate(kind, known, F.col("attempt"), secret)
        drawn = state.withColumn("drawn", F.when(kind == "given", F.concat_ws(" ", new, F.substring_index(known, " ", -1))).otherwise(new))
        place = F.row_number().over(Window.partitionBy("kind", "drawn").orderBy("attempt", "known"))
        checked = drawn.withColumn("_place", place).join(real, ["kind", "drawn"], "left")
        taken = (F.col("_place") > 1) | F.col("_real").isNotNull()
        state = write_table(spark, checked.select("kind", "known", (F.col("attempt") + taken.cast("int")).alias("attempt"), taken.alias("taken")), "surrogates")
        if state.where("taken").isEmpty():
            return state.where("attempt > 0").select("kind", "known", "attempt")
        state = state.drop("taken")


def replace_entities(docs: DataFrame, secret: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with surrogates in its texts and, if named, a column with the ``count`` of replaced mentions.

    Null and empty texts stay as they are. ``secret`` keys the surrogates: with
    the same key and corpus they come out the same.
    """
    spark = docs.sparkSession
    digest = F.md5(F.col(text))
    mention = docs.select(digest.alias("_digest"), F.explode(_mentions(F.col(text))).alias("_m"))
    parts = mention.select("_digest", F.explode(drawn_parts(F.col("_m.kind"), F.col("_m.known"))).alias("_p")).select("_digest", "_p.*")
    parts = write_table(spark, parts.distinct(), "mentions")
    again = redraws(parts.select("kind", "known").distinct(), secret)
    pair = F.struct(F.concat_ws("|", "kind", "known").alias("key"), F.col("attempt").alias("value"))
    again = parts.join(again, ["kind", "known"]).groupBy("_digest").agg(F.map_from_entries(F.collect_list(pair)).alias("_again"))
    again = write_table(spark, again, "redraws")

    def draw(part: Column) -> Column:
        attempt = F.coalesce(F.try_element_at("_again", F.concat_ws("|", part["kind"], part["known"])), F.lit(0))
        return let(F.struct(part["kind"], part["known"], attempt.alias("attempt")), lambda e: surrogate(e["kind"], e["known"], e["attempt"], secret))

    def replaced(m: Column) -> Column:
        drawn = F.transform(drawn_parts(m["kind"], m["known"]), draw)
        return let(drawn, lambda d: in_notation(m["entity"], m["kind"], m["known"], d))

    found = docs.withColumn("_digest", digest).withColumn("_found", _mentions(F.col(text))).join(again, "_digest", "left")
    new = F.transform("_found", replaced)
    between = F.split(F.col(text), _ENTITY)
    joined = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("_new"), i), F.lit("")))), "")
    out = found.withColumn("_new", new).withColumn(text, F.when(F.size("_found") > 0, joined).otherwise(F.col(text)))
    if count:
        out = out.withColumn(count, F.coalesce(F.size(F.filter("_found", lambda m: m["kind"] != "none")), F.lit(0)).cast("long"))
    return out.select(*docs.columns, *([count] if count and count not in docs.columns else []))
