"""Replace personal data in texts by keyed surrogates of the same kind.

Found are e-mail addresses, phone and card numbers, IPv4 addresses, passwords and
tokens, and persons that are named with a title or a common given name, also where
the same text later mentions one of their names alone. Phone numbers are found with
a country code in any grouping, and in usual national groupings; ten digits in a row could be
any number and stay. A
surrogate follows from a secret key and the entity, so one entity has the same
surrogate in every document and in every spelling that only differs in format.
It keeps what the text around it relies on: digits stay digits, a card number
keeps a right check digit, a phone number its country code, and a name its
gender and its script.

Two entities must not share a surrogate, nor may a surrogate be another entity's
real value. All entities of the corpus are checked for that, and those that lose
are drawn again until none collide. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposure_lake.llm.workspace import stored

#: Redrawn surrogates that may stand in the query itself; more of them are joined.
MAX_LISTED = 1000
#: Common given names that mark the next capitalised word as a family name.
FEMALE_NAMES = """Maria Anna Emma Sophie Laura Julia Sarah Lisa Katharina Christine Claudia Sabine Petra Monika Mary Jennifer Linda Elizabeth
 Susan Jessica Karen Emily Carmen Lucía Isabel Pilar Camille Chloé Juliette Nathalie Мария Анна Елена Ольга Наталья Татьяна Екатерина""".split()
MALE_NAMES = """Thomas Michael Peter Stefan Andreas Markus Wolfgang Jürgen John James Robert William David Richard Joseph Charles Daniel
 Matthew José Antonio Juan Carlos Miguel Pedro Pierre Jacques François Nicolas Laurent Julien Александр Дмитрий Сергей Андрей Иван Михаил""".split()
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "г-жа", "госпожа"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "г-н", "господин"]
#: Sixteen syllables of each script, one for each hexadecimal digit.
LATIN = "ba be bo da de do ka ke ko la le lo ma me mo ra".split()
CYRILLIC = "ба бе бо да де до ка ке ко ла ле ло ма ме мо ра".split()

_NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]+(?:\.[\p{L}\d-]+)+",
    "secret": r"(?<![\p{L}\d])(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z\d+/_-]{8,}+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\p{L}\d+.-])(?:\+\d(?:[ .()/-]{0,3}\d){7,14}+|0[1-9](?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{5,8}|[679]\d\d(?: \d\d){3}|8[ -]?\(?\d{3}\)?[ -]?\d{3}-\d\d-\d\d)(?![\p{L}\d])"
             r"|(?<![\p{L}\d+.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\d])",
    "card": r"(?<![\p{L}\d.-])\d(?:[ -]?\d){12,18}+(?![\p{L}\d])",
    "person": rf"(?<!\p{{L}})(?=[\p{{Lu}}г])(?:(?:{'|'.join(FEMALE_TITLES + MALE_TITLES)})\.? {_NAME}(?: {_NAME})?|(?:{'|'.join(FEMALE_NAMES + MALE_NAMES)}) {_NAME})(?!\p{{L}})",
}
#: Country codes at the start of an international number; all others have three digits.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def _entities():
    """All entities of a text, in order; texts without digits or marks can only name persons."""
    return F.when(F.col("text").rlike(r"[\d@=:]"), F.regexp_extract_all("text", F.lit(ANY), 0)).otherwise(
        F.regexp_extract_all("text", F.lit(PATTERNS["person"]), 0))


def _kind(e):
    """Which kind of entity a found string is."""
    return (F.when(e.contains("@"), "email").when(e.rlike(r"^[\p{L}_-]+\s*[=:]"), "secret").when(e.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(e.rlike(r"^\p{L}"), "person").when(e.rlike(r"[+(]") | (F.length(_digits(e)) < 13), "phone").otherwise("card"))


def _digits(e):
    return F.regexp_replace(e, r"\D", "")


def _digest(key: str, kind: str, value, attempt):
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), value, attempt.cast("string")), 256)


def _filled(shape, digest, letters="abcdefghijklmnop"):
    """The shape with its letters and digits exchanged for those of the digest, class by class."""
    digits, lower = F.translate(digest, "abcdef", "271828"), F.translate(digest, "0123456789abcdef", letters)
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substr(digits, i % 64 + 1, F.lit(1)))
                        .when(c.rlike(r"\p{Lu}"), F.upper(F.substr(lower, i % 64 + 1, F.lit(1))))
                        .when(c.rlike(r"\p{L}"), F.substr(lower, i % 64 + 1, F.lit(1))).otherwise(c)), "")


def _check_digit(body):
    """The digit that makes a card number valid."""
    worth = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int")).cast("int"))
    return ((10 - F.aggregate(worth, F.lit(0), lambda a, x: a + x) % 10) % 10).cast("string")


def _card_is_valid(digits):
    return _check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1))


def _in_format(shape, digits):
    """Put new digits into the places of the old ones."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(F.split(shape, ""), start, lambda a, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(a["out"], F.substr(digits, a["next"], F.lit(1))).alias("out"), (a["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(a["out"], c).alias("out"), a["next"].alias("next"))), lambda a: a["out"])


def _new_name(value, key: str, kind: str, attempt, female):
    """A name of four syllables or more in the script of the old one, with an ending that fits its gender."""
    digest = _digest(key, kind, F.lower(value), attempt)
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    syllables = F.transform(F.sequence(F.lit(1), 3 + F.least(attempt, F.lit(40))), lambda i: F.element_at(
        F.when(cyrillic, F.array(*map(F.lit, CYRILLIC))).otherwise(F.array(*map(F.lit, LATIN))), F.conv(F.substr(digest, i, F.lit(1)), 16, 10).cast("int") + 1))
    if kind == "family":
        ending = F.when(cyrillic, F.when(female, "нова").otherwise("нов")).otherwise("nt")
    else:
        ending = F.when(cyrillic, F.when(female, "на").otherwise("н")).otherwise(F.when(female, "na").otherwise("n"))
    return F.initcap(F.concat(F.array_join(syllables, ""), ending))


def _person(e):
    """Title, given name, family name and gender of a found person."""
    titles = "|".join(FEMALE_TITLES + MALE_TITLES)
    title = F.regexp_extract(e, rf"^(?:(?:{titles})\.? )?", 0)
    names = F.split(F.substr(e, F.length(title) + 1), " ")
    family = F.element_at(names, -1)
    given = F.when(F.size(names) > 1, names[0]).otherwise("")
    female = F.when(title != "", title.rlike(rf"^(?:{'|'.join(FEMALE_TITLES)})\.? $")).otherwise(given.isin(FEMALE_NAMES))
    return title, given, family, female


def _units(e):
    """What has a surrogate of its own: the entity, or a person's given and family name.

    ``value`` is the entity without its format, ``shape`` the text to imitate.
    """
    kind = _kind(e)
    _, given, family, female = _person(e)

    def unit(kind, value, shape, female=F.lit(False)):
        return F.struct(kind.alias("kind"), value.alias("value"), shape.alias("shape"), female.alias("female"))
    secret = F.regexp_extract(e, r"[=:]\s*[\"']?(.*)$", 1)
    value = (F.when(kind == "email", F.lower(e)).when(kind == "secret", secret).when(kind == "ip", e).otherwise(_digits(e)))
    shape = F.when(kind == "email", F.lower(e)).when(kind == "secret", secret).otherwise(e)
    people = F.filter(F.array(unit(F.lit("given"), F.lower(given), given, female), unit(F.lit("family"), F.lower(family), family, female)), lambda u: u["value"] != "")
    return F.when(kind == "person", people).otherwise(F.array(unit(kind, value, shape)))


def _surrogate(u, key: str, attempt):
    """The surrogate of one unit in the shape it has in the text."""
    value, shape, kind = u["value"], u["shape"], u["kind"]
    domain = F.substring_index(value, "@", -1)
    host = F.regexp_replace(domain, r"\.[^.]+$", "")
    local = F.concat(_filled(F.substring_index(value, "@", 1), _digest(key, "email", value, attempt)),
                     F.substr(F.translate(_digest(key, "more", value, attempt), "0123456789", "ghijklmnop"), F.lit(1), F.least(attempt, F.lit(60))))
    email = F.concat(local, F.lit("@"), _filled(host, _digest(key, "domain", domain, F.lit(0))), F.substr(domain, F.length(host) + 1))
    digest = _digest(key, "number", value, attempt)
    digits = F.translate(digest, "abcdef", "314159")
    code = F.when(F.startswith(shape, F.lit("+")), F.regexp_extract(value, COUNTRY_CODE, 0)).otherwise(F.regexp_extract(value, "^0", 0))
    phone = _in_format(shape, F.concat(code, F.lit("2"), digits))
    body = F.concat(F.left(value, F.lit(1)), F.substr(digits, F.lit(1), F.length(value) - 2))
    card = F.when(_card_is_valid(value), _in_format(shape, F.concat(body, _check_digit(body)))).otherwise(shape)
    ip = F.concat_ws(".", *[(F.conv(F.substr(digest, F.lit(1 + 4 * k), F.lit(4)), 16, 10).cast("int") % 223 + 1).cast("string") for k in range(4)])
    hexadecimal = value.rlike(r"^[0-9a-f]+$")
    secret_digest = _digest(key, "secret", value, attempt)
    secret = F.when(hexadecimal, F.left(F.repeat(secret_digest, F.ceil(F.length(value) / 64).cast("int")), F.length(value))).otherwise(_filled(shape, secret_digest))
    return (F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "card", card).when(kind == "ip", ip).when(kind == "secret", secret)
            .when(kind == "given", _new_name(shape, key, "given", attempt, u["female"])).otherwise(_new_name(shape, key, "family", attempt, u["female"])))


def _plain(kind, text):
    """A surrogate without its format, to compare it with others."""
    return F.when(kind.isin("phone", "card"), _digits(text)).otherwise(F.lower(text))


def _redrawn(docs: DataFrame, key: str) -> DataFrame | None:
    """Entities whose first surrogate is taken, with the attempt that gives a free one."""
    found = (docs.select(F.explode(_entities()).alias("e")).distinct().select(F.explode(_units(F.col("e"))).alias("u"))
             .select("u.*").groupBy("kind", "value").agg(F.min("shape").alias("shape"), F.min("female").alias("female"), F.lit(0).alias("attempt")))
    units = stored(found, "entities")
    while True:
        drawn = units.withColumn("new", _plain(F.col("kind"), _surrogate({c: F.col(c) for c in units.columns}, key, F.col("attempt"))))
        drawn = drawn.where("kind <> 'card' or new <> value")
        first = drawn.groupBy("kind", "new").agg(F.count("*").alias("n"), F.min(F.struct(F.col("attempt") * -1, "value")).alias("holder"))
        taken = first.where("n > 1").select("kind", "new", F.col("holder.value").alias("holder"))
        real = units.select("kind", F.col("value").alias("new"), F.lit(None).cast("string").alias("holder"))
        lost = (drawn.join(taken, ["kind", "new"]).where("value <> holder").select("kind", "value")
                .union(drawn.join(real, ["kind", "new"], "left_semi").select("kind", "value")).distinct())
        lost = stored(lost, "collisions")
        if lost.isEmpty():
            redrawn = units.where("attempt > 0").select("kind", "value", "attempt")
            return None if redrawn.isEmpty() else redrawn
        again = lost.withColumn("again", F.lit(1))
        units = stored(units.join(again, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again"), "entities")


def _rename(text, names):
    """Put new names where a text mentions one of the old ones alone."""
    old = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.transform(names, lambda n: n["old"]), "|"), F.lit(r")(?!\p{L})"))
    mentions = F.transform(F.regexp_extract_all(text, old, F.lit(0)), lambda m: F.element_at(F.filter(names, lambda n: n["old"] == m), 1)["new"])
    return F.array_join(F.zip_with(F.split(text, old, F.lit(-1)), mentions, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace all personal data found in ``text``; other columns stay as they are.

    Adds ``n_entities``, the number of entities found, without later mentions of a name alone. A text without personal data
    comes back unchanged, and a null text stays null. Numbers of a card's length
    without a right check digit aren't card numbers and stay. Who knows ``key``
    can test guesses about a surrogate, so keep it secret.
    """
    redrawn = _redrawn(docs, key)
    attempts = F.create_map().cast("map<string,int>")
    few = [] if redrawn is None else redrawn.limit(MAX_LISTED + 1).collect()
    if few and len(few) <= MAX_LISTED:
        attempts = F.create_map(*[F.lit(x) for r in few for x in (f"{r['kind']}|{r['value']}", r["attempt"])])
    elif few:
        one = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(_entities()).alias("e"))
        per_text = (one.select("text_hash", F.explode(_units(F.col("e"))).alias("u")).select("text_hash", "u.kind", "u.value").distinct().join(redrawn, ["kind", "value"])
                    .groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws("|", "kind", "value"), "attempt"))).alias("_attempts")))
        docs = docs.withColumn("_hash", F.xxhash64("text")).join(per_text.withColumnRenamed("text_hash", "_hash"), "_hash", "left").drop("_hash")
        attempts = F.coalesce("_attempts", attempts)

    def drawn(e):
        return F.transform(_units(e), lambda u: _surrogate(u, key, F.coalesce(attempts[F.concat_ws("|", u["kind"], u["value"])], F.lit(0))))

    def new(e):
        units = drawn(e)
        name = F.concat(_person(e)[0], F.array_join(units, " "))
        before = F.regexp_extract(e, r"^[^=:]*[=:]\s*[\"']?", 0)
        return F.when(_kind(e) == "person", name).when(_kind(e) == "secret", F.concat(before, units[0])).otherwise(units[0])

    names = [c for c in docs.columns if c != "_attempts"]
    people = F.filter(F.array_distinct("_found"), lambda e: _kind(e) == "person")
    docs = docs.withColumn("_found", _entities()).withColumn("_new", F.transform("_found", new)).withColumn("_names", F.flatten(F.transform(
        people, lambda e: F.zip_with(_units(e), drawn(e), lambda u, name: F.struct(u["shape"].alias("old"), name.alias("new"))))))
    gaps = F.transform(F.split("text", ANY, -1), lambda gap: F.when(F.size("_names") > 0, _rename(gap, F.col("_names"))).otherwise(gap))
    text = F.array_join(F.zip_with(gaps, "_new", lambda gap, e: F.concat(gap, F.coalesce(e, F.lit("")))), "")
    has = F.coalesce(F.size("_found") > 0, F.lit(False))
    out = {"text": F.when(has, text).otherwise(F.col("text"))}
    return docs.select(*[out.get(c, F.col(c)).alias(c) for c in names], F.when(has, F.size("_found")).otherwise(0).alias("n_entities"))
