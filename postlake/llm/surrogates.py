"""Replaces personal data in texts by keyed surrogates of the same kind, with SQL functions only.

Found are e-mail addresses, telephone numbers, payment card numbers, IPv4 addresses and names after
a title, with all other mentions of these names in the same text. A surname alone stands for the
person whose full name ends in it. The same person or number gets the same surrogate everywhere, however it is written, and two
different ones never share a surrogate: candidates that collide with each other or with a value that
occurs in the texts are drawn again. A surrogate keeps what readers and parsers rely on: the
punctuation of numbers, a valid check digit of cards, and the gender, script and case of names.
Without the key, surrogates cannot be traced back by trying values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.catalog import read, work_root

SALTS = 16
#: Digits of a telephone number that are drawn anew; each further attempt draws one more.
DRAWN_DIGITS = 7
MAX_ATTEMPTS = 100

#: Titles that announce a name, by gender (n where they tell none) and script.
TITLES = {
    ("f", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"),
    ("m", "latin"): ("Mr", "Herr", "Monsieur", "Señor", "Sr"),
    ("f", "cyrillic"): ("Госпожа", "госпожа", "г-жа"),
    ("m", "cyrillic"): ("Господин", "господин", "г-н"),
    ("n", "latin"): ("Dr", "Prof", "Professor", "Mx"),
}
#: Given names by gender and script.
GIVEN = {
    ("f", "latin"): "Anna Clara Elena Emma Julia Laura Lena Lucia Maria Marta Nina Nora Paula Rosa Sara Vera".split(),
    ("m", "latin"): "Adam Daniel David Emil Felix Hugo Jakob Jonas Leon Lucas Martin Max Oscar Paul Simon Victor".split(),
    ("f", "cyrillic"): "Анна Вера Дарья Елена Ирина Лидия Мария Нина Ольга Полина Раиса Софья Тамара Ульяна Юлия Яна".split(),
    ("n", "latin"): "Alex Ariel Charlie Eden Jamie Jona Kim Luca Mika Noa Robin Sam Sascha Sidney Toni Yuri".split(),
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Фёдор".split(),
}
#: Syllables of family names.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke ko la le lo ma me mo na ne no pa po ra re ro sa se ta to va".split(),
    "cyrillic": "ба бе бо да де до фа фе га го ка ке ко ла ле ло ма ме мо на не но па по ра ре ро са се та то ва".split(),
}

_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
#: Forms of telephone numbers. Stricter ones come first, so that a number that follows in the text is not taken in.
PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d]|[.-]\d)",
    r"\+\d{8,15}(?![\d]|[.-]\d)",
    r"(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?|0)\d(?:[ .-]\d\d){4}(?![\d]|[.-]\d)",
    r"\+\d{1,3}[ .-]\(?\d{1,5}\)?[ .-]\d{6,10}(?![\d]|[.-]\d)",
    r"\+\d(?:(?:[ ./-]|[ .-]?\(|\)[ .-]?)?\d){7,14}",
    r"\(?0\d{1,4}\)?[ /-]\d{5,9}(?!\w)",
    r"(?:0\d{8,11}|1?[2-9]\d{9})(?!\w)",
)
#: A capitalised name, without the ending of a genitive.
_NAME = r"\p{Lu}\p{L}*(?:['’-](?![sS](?!\p{L}))\p{L}+)*"
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d]|-\d)",
    "phone": rf"(?<![\w+]|\d[.,-])(?:{'|'.join(PHONES)})(?![\d]|[.-]\d)",
    "name": rf"(?<![\w-])(?:{_TITLE})\.? {_NAME}(?: {_NAME})?",
}
ANY = "|".join(PATTERNS.values())


def _kind(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, r"\D", ""))
    return (F.when(value.contains("@"), "email").when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
            .when(value.rlike(r"^\p{L}"), "name").when(value.startswith("+") | (digits < 13), "phone").otherwise("card"))


def _entity(value: Column, kind: Column) -> Column:
    """What identifies the number or address behind a value, whatever its punctuation or case."""
    return F.when(kind.isin("card", "phone"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _untitled(value: Column) -> Column:
    return F.regexp_replace(value, rf"^(?:{_TITLE})\.? ", "")


def _name(value: Column) -> Column:
    """A name without title, equal for all ways to write it in capitals or small letters."""
    return F.regexp_replace(F.lower(_untitled(value)), "ß", "ss")


def _pattern(text: Column) -> Column:
    """The pattern of all personal data in a text: ANY, and the names that follow a title somewhere in it."""
    names = F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), _untitled)
    surnames = F.transform(names, lambda name: F.regexp_replace(name, "^.* ", ""))
    # Full names come first, so that they are not found in parts. A single letter is no name by itself.
    forms = F.array_distinct(F.concat(*[F.transform(part, form) for part in (F.filter(names, lambda name: name.contains(" ")), surnames)
                                        for form in (lambda name: name, F.upper, F.initcap)]))
    forms = F.filter(forms, lambda name: F.length(name) > 1)
    own = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}_-])(?:"), F.array_join(forms, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.when(F.size(forms) > 0, own).otherwise(F.lit(ANY))


def _people(values: Column) -> Column:
    """The titled names among the values of a text, each with its place, group and name."""
    found = F.transform(values, lambda value, place: F.struct(place.alias("place"), _group(value).alias("group"),
                                                              _name(value).alias("name")))
    return F.filter(found, lambda person: person["group"].isNotNull())


def _person(group: Column, name: Column, place: Column, people: Column) -> Column:
    """The person whom a name means: of those it fits, one with a full name, and the last before it or else the first."""
    neutral = group.isNull() | group.startswith("n")
    fits = F.filter(people, lambda p: (neutral | (p["group"] == group) | p["group"].startswith("n"))
                    & ((p["name"] == name) | (~name.contains(" ") & p["name"].endswith(F.concat(F.lit(" "), name)))))
    best = F.array_max(F.transform(fits, lambda p: F.struct(
        p["name"].contains(" ").alias("full"), (p["place"] <= place).alias("before"),
        F.when(p["place"] <= place, p["place"]).otherwise(-p["place"]).alias("near"),
        F.concat(p["group"], F.lit(":"), p["name"]).alias("entity"))))
    return F.coalesce(best["entity"], F.concat(F.coalesce(group, F.get(people, F.lit(0))["group"]), F.lit(":"), name))


def _group(value: Column) -> Column:
    """Gender and script that the title of a name tells."""
    cases = [F.when(value.rlike(rf"^(?:{'|'.join(titles)})[. ]"), F.lit("-".join(group))) for group, titles in TITLES.items()]
    return F.coalesce(*cases)


def _draw(seed: Column, place: int, size: int) -> Column:
    """A number below `size` from the `place`-th part of a hexadecimal digest."""
    return F.pmod(F.conv(F.substring(seed, 1 + 6 * place, 6), 16, 10).cast("long"), F.lit(size))


def _pick(seed: Column, place: int, values: list[str]) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), _draw(seed, place, len(values)).cast("int"))


def _digits(seed: Column, count: Column) -> Column:
    """`count` decimal digits, at most 32."""
    return F.substring(F.translate(seed, "abcdef", "012345"), F.lit(1), count)


def _with_check_digit(digits: Column) -> Column:
    """The digits followed by the digit that makes the number pass the Luhn test."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, 2 * d.cast("int")).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return F.concat(digits, F.pmod(10 - total % 10, F.lit(10)).cast("string"))


def _candidate(entity: Column, kind: Column, seed: Column, attempt: int) -> Column:
    """A surrogate entity of the same kind."""
    size = F.length(entity)
    email = F.concat(F.translate(F.substring(seed, 1, 10), "0123456789", "ghjkmnpqrs"), F.lit("@example."), _pick(seed, 3, ["com", "net", "org"]))
    ip = F.concat_ws(".", 1 + _draw(seed, 0, 223), *[_draw(seed, k, 256) for k in (1, 2, 3)])
    card = _with_check_digit(F.concat(F.substring(entity, 1, 1), _digits(seed, size - 2)))
    # The leading digits tell country and area; the rest is drawn, and more of it where an area is full.
    drawn = F.least(size, F.lit(DRAWN_DIGITS + attempt))
    phone = F.concat(F.substring(entity, F.lit(1), size - drawn), _digits(seed, drawn))
    names = [F.when(F.col("entity").startswith("-".join(group)), F.concat(
        F.lit("-".join(group) + ":"), _pick(seed, 0, given), F.lit(" "),
        F.initcap(F.concat(*[_pick(seed, 1 + k % 9, SYLLABLES[group[1]]) for k in range(4 + attempt)]))))
        for group, given in GIVEN.items()]
    return (F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone)
            .otherwise(F.coalesce(*names)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """kind, entity, surrogate for distinct (kind, entity); no surrogate occurs twice or is itself an entity."""
    waiting, settled, attempt = entities, None, 0
    while settled is None or not waiting.isEmpty():
        if attempt == MAX_ATTEMPTS:
            raise RuntimeError("the texts hold nearly all numbers of some kind, which leaves none for surrogates")
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", F.lit(attempt)), 256)
        drawn = waiting.withColumn("surrogate", _candidate(F.col("entity"), F.col("kind"), seed, attempt))
        first = drawn.groupBy("kind", F.lower("surrogate").alias("drawn")).agg(F.min("entity").alias("entity"))
        taken = entities.select("kind", F.col("entity").alias("drawn"))
        if settled is not None:
            taken = taken.union(settled.select("kind", F.lower("surrogate").alias("drawn")))
        won = first.join(taken, ["kind", "drawn"], "left_anti").select("kind", "entity")
        new = drawn.join(won, ["kind", "entity"], "left_semi").select("kind", "entity", "surrogate")
        settled = (new if settled is None else settled.union(new)).checkpoint()
        waiting = waiting.join(settled, ["kind", "entity"], "left_anti").checkpoint()
        attempt += 1
    return settled


def _written(value: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the form in which the value was written."""
    gaps, digits = F.split(value, r"\d", -1), F.split(surrogate, "")
    number = F.array_join(F.zip_with(gaps, F.concat(digits, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    title = F.regexp_extract(value, rf"^((?:{_TITLE})\.? )", 1)
    person = F.regexp_replace(surrogate, "^[^:]*:", "")
    named = _untitled(value)
    person = F.when(named.contains(" "), person).otherwise(F.regexp_extract(person, " (.*)$", 1))
    shouted = (named == F.upper(named)) & (F.length(named) > 1)
    return (F.when(kind.isin("card", "phone"), number)
            .when(kind == "name", F.concat(title, F.when(shouted, F.upper(person)).otherwise(person))).otherwise(surrogate))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Texts of `docs` (doc_id, text) with surrogates in place of personal data.

    Returns doc_id, text and n_replaced for each row; a null text stays null. Texts without personal
    data are unchanged. Rows that repeat a doc_id are treated each by their own text, and equal rows all
    come back. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    signs = F.col("text").rlike(r"@|\d\D?\d|(?:%s)" % _TITLE) & F.col("text").rlike(ANY)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    private = (rows.filter(signs).withColumn("digest", F.xxhash64("text"))
               .withColumn("pattern", F.when(F.col("text").rlike(PATTERNS["name"]), _pattern(F.col("text"))).otherwise(F.lit(ANY))))
    found = (private.withColumn("values", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
             .withColumn("people", F.when(F.col("text").rlike(PATTERNS["name"]), _people(F.col("values"))))
             .select("doc_id", "digest", "people", F.posexplode("values").alias("number", "value"))
             .withColumn("kind", _kind(F.col("value")))
             .withColumn("entity", F.when(F.col("kind") == "name", _person(_group(F.col("value")), _name(F.col("value")), F.col("number"),
                                                                           F.col("people")))
                         .otherwise(_entity(F.col("value"), F.col("kind"))))
             .drop("people").dropDuplicates(["doc_id", "digest", "number"]).checkpoint())
    surrogates = assign_surrogates(found.select("kind", "entity").distinct(), key)
    # One value can occur in very many documents, so its rows are spread over several keys.
    spread = surrogates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    written = (found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
               .join(spread, ["kind", "entity", "salt"])
               .groupBy("doc_id", "digest")
               .agg(F.array_sort(F.collect_list(F.struct("number", _written(F.col("value"), F.col("kind"), F.col("surrogate"))
                                                         .alias("value")))).alias("values")))
    values = F.concat(F.col("values.value"), F.array(F.lit("")))
    replaced = (private
                .join(written.withColumnRenamed("doc_id", "id").withColumnRenamed("digest", "own"),
                      F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("own")))
                .select("doc_id", F.array_join(F.zip_with(F.split("text", F.col("pattern"), -1), values, lambda a, b: F.concat(a, b)), "").alias("text"),
                        F.size("values").cast("long").alias("n_replaced")))
    return rows.filter(~F.coalesce(signs, F.lit(False))).withColumn("n_replaced", F.lit(0).cast("long")).unionByName(replaced)


def documents_with_surrogates(spark: SparkSession, tables: str, key: str = "change this key") -> DataFrame:
    """All documents with personal data replaced. Set a secret `key` of your own, and keep it to stay consistent."""
    return replace_personal_data(read(spark, tables, "documents"), key)
