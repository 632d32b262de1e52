"""Replacing personal data by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, IP addresses, account numbers, secrets and names after a
form of address are found by one pattern. A surrogate follows from a secret key and the
entity, so the same entity gets the same surrogate everywhere. It keeps the entity's
punctuation, letter case and length of digits, a name also its gender and script. Given
names and surnames have surrogates of their own, which also replace them where the same
document mentions them without a form of address. Distinct
entities must stay distinct: surrogates that meet each other or a real entity are drawn
anew until none do. All of it is DataFrame work inside the JVM.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir

MALE = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "госпожа"]
#: Given names by gender and script, and the syllables that surnames are made of.
GIVEN = {("male", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Leon", "Oscar"],
         ("female", "latin"): ["Alma", "Berta", "Clara", "Diana", "Emma", "Flora", "Helena", "Irma", "Laura", "Olga"],
         ("male", "cyrillic"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Лев", "Олег", "Павел"],
         ("female", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Инна", "Лидия", "Мария", "Нина", "Ольга"]}
SYLLABLES = {"latin": ["ba", "den", "fer", "go", "hal", "kin", "lor", "mar", "nes", "pol", "ri", "san", "tov", "vel", "wen", "zan"],
             "cyrillic": ["ба", "вер", "гор", "дан", "зим", "кол", "лес", "мар", "нов", "пет", "ров", "сам", "тих", "фом", "хар", "чер"]}

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.)+[A-Za-z]{2,24}(?![\w-])"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)"
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)")
ACCOUNT = (r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4}"
           r"|[A-Z]{2}\d{2}(?: ?\d{4}){3,6}(?: ?\d{1,3})?)(?!\w)")
SECRET = (r"(?<!\w)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|(?:AKIA|ASIA)[0-9A-Z]{16}"
          r"|(?:sk|gh[pousr]|xox[bp])[-_][0-9A-Za-z_-]{16,})(?!\w)")
ADDRESS = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(MALE + FEMALE)})\.? "
#: A capitalized word, without the 's of a possessive.
WORD = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))++"
NAME = rf"{ADDRESS}{WORD}(?: {WORD})?"
MENTION = rf"(?<![\p{{L}}\p{{N}}_]){WORD}"
#: Stands for the surname where a given name is looked at by itself, as in "Mr John _".
REST = " _"
ENTITY = "|".join([EMAIL, IP, PHONE, ACCOUNT, SECRET, NAME])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times but compute it once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email").when(entity.rlike(rf"^(?:{IP})$"), "ip")
            .when(entity.rlike(f"^{ADDRESS}"), "name").otherwise("code"))


def _female(entity: Column) -> Column:
    return F.regexp_extract(entity, r"^\p{L}+", 0).isin(*FEMALE)


def _parts(entity: Column) -> Column:
    """A name's surname and given name, each after the form of address; others as they are."""
    address, words = F.regexp_extract(entity, f"^{ADDRESS}", 0), F.split(F.regexp_replace(entity, f"^{ADDRESS}", ""), " ")
    return F.when(_kind(entity) != "name", F.array(entity)).when(F.size(words) == 1, F.array(entity)).otherwise(
        F.array(F.concat(address, F.get(words, 1)), F.concat(address, F.get(words, 0), F.lit(REST))))


def _word(part: Column) -> Column:
    """The bare word of a part of a name."""
    return F.regexp_replace(part, f"^{ADDRESS}|{REST}$", "")


def _cased(word: Column, like: Column) -> Column:
    return F.when(like == F.upper(like), F.upper(word)).otherwise(word)


def identity(entity: Column) -> Column:
    """What an entity is, however it is written: punctuation and case don't count.

    Names are given in parts; given names of men and women differ.
    """
    return _with(_kind(entity), lambda kind: F.when(kind == "email", F.lower(entity))
                 .when(kind == "ip", entity).when(kind == "name", F.concat(F.lower(F.regexp_replace(entity, f"^{ADDRESS}", "")),
                                                  F.when(entity.endswith(REST) & _female(entity), "f").otherwise("")))
                 .otherwise(F.lower(F.regexp_replace(entity, r"[^0-9A-Za-z]", ""))))


def _draw(seed: Column, place, size: int) -> Column:
    return F.pmod(F.xxhash64(seed, place if isinstance(place, Column) else F.lit(place)), F.lit(size)).cast("int")


def _pick(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), number + 1)


def _recode(text: Column, seed: Column, kept: int = 0) -> Column:
    """Other letters and digits in the same places; the first ``kept`` of them stay.

    A character is drawn by its rank among letters and digits, so the same number written
    with other separators gets the same digits. Hexadecimal text stays hexadecimal.
    """
    alphabet = F.when(text.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

    def step(done: Column, char: Column, letters: Column) -> Column:
        rank, digit = done["rank"], char.between("0", "9")
        letter = F.char(F.lit(97) + F.pmod(F.xxhash64(seed, rank), letters))
        new = (F.when(rank < kept, char).when(digit, _draw(seed, rank, 10).cast("string"))
               .when(char == F.lower(char), letter).otherwise(F.upper(letter)))
        coded = digit | (F.lower(char) != F.upper(char))
        return F.struct(F.concat(done["text"], F.when(coded, new).otherwise(char)).alias("text"),
                        (rank + coded.cast("int")).alias("rank"))

    return _with(alphabet, lambda letters: F.aggregate(
        F.split(text, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("rank")),
        lambda done, char: step(done, char, letters), lambda done: done["text"]))


def _name(entity: Column, seed: Column, draw: Column) -> Column:
    """Another part of a name after the same form of address; it gets longer with every new draw."""
    address = F.regexp_extract(entity, f"^{ADDRESS}", 0)

    def written(script: str) -> Column:
        given = F.array_join(F.transform(F.sequence(F.lit(0), draw), lambda i: F.when(
            _female(entity), _pick(GIVEN["female", script], _draw(seed, i, 10))).otherwise(
            _pick(GIVEN["male", script], _draw(seed, i, 10)))), "-")
        surname = F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(1), draw + 4), lambda i: _pick(SYLLABLES[script], _draw(seed, i, 16))), ""))
        return F.concat(address, F.when(entity.endswith(REST), F.concat(given, F.lit(REST))).otherwise(surname))

    return F.when(_word(entity).rlike(r"\p{IsCyrillic}$"), written("cyrillic")).otherwise(written("latin"))


def _email(entity: Column, seed: Column) -> Column:
    """Another address at a reserved domain."""
    domain = F.substring_index(entity, "@", -1)
    host = F.concat(_recode(F.substring_index(domain, ".", 1), F.concat(seed, F.lit("@"))),
                    F.lit(".example."), _pick(["com", "net", "org"], _draw(seed, -1, 3)))
    return F.concat(_recode(F.substring_index(entity, "@", 1), seed), F.lit("@"),
                    F.when(domain == F.upper(domain), F.upper(host)).otherwise(host))


def surrogate(entity: Column, key: str, draw: Column) -> Column:
    """The replacement of an entity, or of one part of a name, at its ``draw``-th attempt."""

    def replace(kind: Column, seed: Column) -> Column:
        ip = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: (_draw(seed, i, 254) + 1).cast("string")), ".")
        return (F.when(kind == "email", _email(entity, seed)).when(kind == "ip", ip)
                .when(kind == "name", _name(entity, seed, draw))
                .when(entity.startswith("+"), _recode(entity, seed, 1)).otherwise(_recode(entity, seed)))

    seed = F.sha2(F.concat_ws("|", F.lit(key), identity(entity), draw.cast("string")), 256)
    return _with(_kind(entity), lambda kind: _with(seed, lambda one: replace(kind, one)))


def entities_in(text: Column) -> Column:
    """All entities of a text in order; null and empty texts have none.

    Names follow a form of address and everything else has a digit or an @, so most texts
    are not searched any further.
    """
    forms = [form for form in MALE + FEMALE if not any(x != form and x in form for x in MALE + FEMALE)]
    hint = functools.reduce(lambda a, b: a | b, [text.contains(form) for form in forms], text.rlike("[0-9@]"))
    return F.when(hint, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def redraws(entities: DataFrame, key: str) -> DataFrame:
    """The identities whose first surrogates clash, each with the draw that doesn't.

    ``entities`` has the distinct ``entity`` and ``identity`` of the corpus. A clash is a
    surrogate that two identities share or that is itself a real identity. Of those that
    share one the smallest identity keeps it.
    """
    spark = entities.sparkSession
    folder = new_run_dir(spark, "surrogate-draws")
    (entities.groupBy("identity").agg(F.min("entity").alias("entity")).withColumn("draw", F.lit(0))
     .write.parquet(f"{folder}/0"))
    turn = 0
    while True:
        drawn = spark.read.parquet(f"{folder}/{turn}")
        made = drawn.select(identity(surrogate(F.col("entity"), key, F.col("draw"))).alias("value"), "identity")
        real = drawn.select(F.col("identity").alias("value"), F.lit(None).cast("string").alias("identity"))
        clashing = (made.unionAll(real).groupBy("value")
                    .agg(F.count("identity").alias("made"), F.count("*").alias("all"), F.min("identity").alias("first"))
                    .where((F.col("made") > 0) & (F.col("all") > 1)))
        losers = (made.join(clashing, "value")
                  .where((F.col("identity") != F.col("first")) | (F.col("all") > F.col("made")))
                  .select("identity", F.lit(1).alias("again")))
        losers.write.parquet(f"{folder}/clash{turn}")
        losers = spark.read.parquet(f"{folder}/clash{turn}")
        if losers.isEmpty():
            return drawn.where("draw > 0").select("identity", "draw")
        turn += 1
        (drawn.join(losers, "identity", "left")
         .select("identity", "entity", (F.col("draw") + F.coalesce("again", F.lit(0))).alias("draw"))
         .write.parquet(f"{folder}/{turn}"))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with every detected entity in their texts replaced by its surrogate.

    Texts without entities stay as they are, null and empty ones too, and so do all other
    columns. Equal entities get equal surrogates in every document and repeated row. Names
    found in a document are replaced wherever it mentions them.
    """
    found = entities_in(F.col(text))
    folder = new_run_dir(docs.sparkSession, "entities")
    (docs.select(F.xxhash64(text).alias("doc"), F.explode(F.flatten(F.transform(found, _parts))).alias("entity"))
     .select("doc", "entity", identity(F.col("entity")).alias("identity")).distinct().write.parquet(folder))
    entities = docs.sparkSession.read.parquet(folder)
    again = redraws(entities.select("entity", "identity").distinct(), key)
    (entities.select("doc", "identity").distinct().join(again, "identity").groupBy("doc")
     .agg(F.map_from_entries(F.collect_list(F.struct("identity", "draw"))).alias("draws"))
     .write.parquet(f"{folder}-redrawn"))
    by_doc = docs.sparkSession.read.parquet(f"{folder}-redrawn")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    joined = (docs.select(row, F.xxhash64(text).alias("doc"), found.alias("found"))
              .join(by_doc, "doc", "left"))
    whole = F.col("row").getField(text)
    draw = lambda entity: F.when(F.col("draws").isNull(), 0).otherwise(
        F.coalesce(F.element_at("draws", identity(entity)), F.lit(0)))
    made = lambda entity: _with(draw(entity), lambda attempt: surrogate(entity, key, attempt))
    # The first mention of each name, and the surrogates by the bare word in lower case.
    parts = F.flatten(F.transform(F.filter("found", lambda entity: _kind(entity) == "name"), _parts))
    joined = joined.withColumn("parts", F.array_distinct(parts))
    joined = joined.withColumn("words", F.transform("parts", lambda part: F.lower(_word(part))))
    joined = joined.withColumn("names", F.when(F.size("parts") > 0, _with(F.array_distinct("words"), lambda words: (
        F.map_from_arrays(words, F.transform(words, lambda word: _word(made(
            F.element_at("parts", F.array_position("words", word).cast("int"))))))))))
    known = lambda word: F.coalesce(_cased(F.element_at("names", F.lower(word)), word), word)
    bare = lambda word: F.when(F.map_contains_key("names", F.lower(word)), known(word)).otherwise(
        F.array_join(F.transform(F.split(word, "-"), known), "-"))
    renamed = lambda text: F.array_join(F.zip_with(
        F.split(text, MENTION, -1), F.transform(F.regexp_extract_all(text, F.lit(MENTION), F.lit(0)), bare),
        lambda piece, other: F.concat(piece, F.coalesce(other, F.lit("")))), "")
    named = lambda entity: F.concat(F.regexp_extract(entity, f"^{ADDRESS}", 0), F.array_join(F.transform(
        F.split(F.regexp_replace(entity, f"^{ADDRESS}", ""), " "), known), " "))
    new = F.transform("found", lambda entity: F.when(_kind(entity) == "name", named(entity)).otherwise(made(entity)))
    pieces = F.zip_with(F.split(whole, ENTITY, -1), new, lambda piece, other: F.concat(
        F.when(F.col("names").isNull(), piece).otherwise(renamed(piece)), F.coalesce(other, F.lit(""))))
    replaced = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(whole)
    return joined.select(*[replaced.alias(c) if c == text else F.col("row").getField(c).alias(c)
                           for c in docs.columns])
