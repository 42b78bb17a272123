"""Replacement of personal data and secrets by keyed surrogates of the same kind.

Found are e-mail addresses, telephone, card and IPv4 numbers, passwords and tokens, and names
after a form of address. A surrogate keeps the layout of what it replaces: digits stand for
digits, telephone numbers keep their country code and punctuation, card numbers stay valid,
names keep the form of address, the gender it tells and the script.

An entity is known by its canonical form, so that ``(619) 555-0053`` and ``+1 619 555 0053``
stay the same person, in all documents. The canonical forms of a corpus are listed once;
surrogates that two of them share, or that are themselves found in the corpus, are drawn
again until all are distinct. A family name is an entity of its own, so ``Mr John Jones``,
``Mr Jones`` and ``Dr Jones`` keep one surname. The same key gives the same surrogates for the same corpus.

A secret needs ``LEAST_SECRET`` letters or digits, so the blank line of a form is none.

The key is a literal in the query plans, so event logs must be kept as safe as the key.

Everything is a DataFrame expression. Only documents with a finding are shuffled. A null text
stays null. Rows are told apart by doc_id and text.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path

# Forms of address that precede a name, by the gender they tell.
MALE_TITLES = ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Don", "Господин"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mlle", "Señora", "Doña", "Госпожа"]
OTHER_TITLES = ["Dr", "Prof", "Доктор"]

# Surrogate names by script and gender.
GIVEN = {
    ("latin", "m"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Karl", "Leo",
                     "Martin", "Noah", "Oscar", "Paul", "Robert", "Simon", "Thomas", "Victor", "Walter"],
    ("latin", "f"): ["Anna", "Bella", "Clara", "Diana", "Emma", "Fiona", "Greta", "Helena", "Irene", "Julia", "Klara",
                     "Laura", "Maria", "Nora", "Olivia", "Paula", "Rosa", "Sara", "Teresa", "Vera"],
    ("latin", "x"): ["Alex", "Andrea", "Charlie", "Kim", "Luca", "Nicola", "Robin", "Sam", "Sascha", "Toni"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Лев", "Олег", "Павел"],
    ("cyrillic", "f"): ["Алла", "Вера", "Галина", "Дарья", "Елена", "Инна", "Лидия", "Нина", "Ольга", "Полина"],
    ("cyrillic", "x"): ["Женя", "Саша", "Валя", "Слава", "Шура"],
}
FAMILY = {
    "latin": ["Albers", "Baum", "Carver", "Dorn", "Ellis", "Falk", "Garner", "Holm", "Ingram", "Jansen", "Keller",
              "Lind", "Marlow", "Norden", "Olsen", "Palmer", "Quist", "Renner", "Sander", "Thorne", "Ullman", "Varga",
              "Winter", "Young", "Zeller"],
    "cyrillic": ["Белов", "Волков", "Громов", "Дроздов", "Ершов", "Жуков", "Зимин", "Котов", "Лосев", "Панов"],
}

NAME = r"\p{Lu}[\p{L}'’-]+"
# Scripts without blanks between words, where an e-mail address may follow the text directly.
# Ranges (Thai and Lao, Burmese, Khmer, kana, Han) are far quicker to match than names of scripts.
UNSPACED = (r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}"
            r"\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}")
LOCAL = rf"[A-Za-z0-9._%+\-[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]]"
DOMAIN = r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
# Marks before an address may be markup, as in _a@b.org_, and stay in place.
MARKS = r"^[._%+-]+(?=[^@])"
LEAST_SECRET = 4
ENTITY = "|".join([
    rf"(?:(?<!{LOCAL}){LOCAL}++|(?<![{UNSPACED}])[{UNSPACED}]++)@{DOMAIN}",
    r"(?i:password|passwd|secret|token|api_key)\s?[=:]\s?\"?"
    rf"(?=(?:[_+/-]*[A-Za-z0-9]){{{LEAST_SECRET}}})[A-Za-z0-9_+/-]{{8,}}\"?",
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]?\d)",
    r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    rf"\b(?:{'|'.join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)})\.? {NAME}(?: {NAME})?",
])

# Every entity has one of these characters or a capitalised word before a capital. Few texts do,
# and this is far quicker to search for than ENTITY.
HINT = r"[0-9@=:]|\b[DFHMPSГД]\p{L}{1,9}\.? \p{Lu}"


def _kind(entity: Column) -> Column:
    return (F.when(entity.contains("@"), "email")
            .when(entity.rlike(r"^(?i:password|passwd|secret|token|api_key)\s?[=:]"), "secret")
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
            .when(entity.rlike(r"^\d(?:[ -]?\d){12,18}$"), "card")
            .when(entity.rlike(r"^[(+\d]"), "phone").otherwise("name"))


def _digits(entity: Column) -> Column:
    return F.regexp_replace(entity, r"\D", "")


def _secret(entity: Column) -> Column:
    return F.regexp_extract(entity, r"[=:]\s?\"?([^\"\s]+)\"?$", 1)


def canonical(kind: Column, entity: Column) -> Column:
    """The form under which spellings of one entity are the same."""
    return (F.when(kind == "phone", F.right(_digits(entity), F.lit(10)))
            .when(kind == "card", _digits(entity)).when(kind == "secret", _secret(entity))
            .when(kind == "name", F.lower(F.regexp_replace(entity, r"^(\S+?)\.? ", "$1 ")))
            .when(kind == "email", F.lower(F.regexp_replace(entity, MARKS, ""))).otherwise(F.lower(entity)))


def _number(digest: Column, at: int | Column, modulus: int) -> Column:
    """A number below ``modulus`` from six digits of a hexadecimal digest."""
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(F.substring(digest, F.pmod(at * 5, F.lit(122)) + 1, F.lit(6)), 16, 10).cast("long") % modulus


def _redraw(text: Column, digest: Column) -> Column:
    """``text`` with other letters and digits from the digest in the places of its own.

    Hexadecimal text stays hexadecimal, and capitals stay capitals.
    """
    letters = F.when(text.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)

    def other(char: Column, i: Column) -> Column:
        letter = F.char((_number(digest, i, 26 * 6) % letters) + F.when(char.rlike("[A-Z]"), 65).otherwise(97))
        return F.when(char.rlike(r"\p{N}"), _number(digest, i, 10).cast("string")).when(
            char.rlike(r"[\p{L}\p{M}]"), letter).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _luhn_digit(digits: Column) -> Column:
    """The check digit that follows ``digits`` on a payment card."""
    def worth(char: Column, i: Column) -> Column:
        doubled = char.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def name_parts(names: DataFrame) -> DataFrame:
    """(known, family, given, feminine) of canonical names ``title [given] family``.

    ``given`` holds the gender, the given name and the family name, or is null. A title that tells
    no gender takes it from another title of the same full name. The feminine ending of a Cyrillic
    family name is no part of ``family``.
    """
    title = lambda titles: F.col("known").rlike(f"^(?:{'|'.join(t.lower() for t in titles)}) ")
    words = F.split("known", " ")
    last, ending = F.element_at(words, -1), "(?<=ов|ев|ёв|ин|ын)а$"
    told = F.when(title(MALE_TITLES), "m").when(title(FEMALE_TITLES), "f")
    full = Window.partitionBy(F.when(F.size(words) > 2, F.substring_index("known", " ", -2)).otherwise(F.col("known")))
    rows = names.select("known", told.alias("told"), F.min(told).over(full).alias("least"), F.max(told).over(full).alias("most"))
    gender = F.coalesce("told", F.when(F.col("least") == F.col("most"), F.col("least")), F.lit("x"))
    return rows.select(
        "known", F.regexp_replace(last, ending, "").alias("family"),
        F.when(F.size(words) > 2, F.concat_ws(" ", gender, F.substring_index("known", " ", -2))).alias("given"),
        (last.rlike(ending) | (gender == "f")).alias("feminine"))


def _drawn_names(names: list[str], digest: Column, attempt: Column) -> Column:
    """A name from the list; one that must be drawn again becomes a double name, then a triple one."""
    return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: F.element_at(
        F.array(*map(F.lit, names)), (_number(digest, i, len(names)) + 1).cast("int"))), "-")


def _name_surrogate(kind: Column, known: Column, digest: Column, attempt: Column) -> Column:
    """Surrogate of a family name, in lower case, or of a given name, followed by the true family name."""
    def by_script(script: str) -> Column:
        given = F.when(known.startswith("m "), _drawn_names(GIVEN[script, "m"], digest, attempt)).when(
            known.startswith("f "), _drawn_names(GIVEN[script, "f"], digest, attempt)).otherwise(
            _drawn_names(GIVEN[script, "x"], digest, attempt))
        return F.when(kind == "family", F.lower(_drawn_names(FAMILY[script], digest, attempt))).otherwise(
            F.concat_ws(" ", given, F.substring_index(known, " ", -1)))

    return F.when(known.rlike(r"\p{IsCyrillic}"), by_script("cyrillic")).otherwise(by_script("latin"))


def draw(kind: Column, known: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a canonical form at some attempt."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, known, attempt.cast("string")), 512)
    domain = F.sha2(F.concat(F.lit(key), F.substring_index(known, "@", -1)), 512)
    top = F.regexp_extract(known, r"\.(com|net|org)$", 1)
    email = F.concat(_redraw(F.substring_index(known, "@", 1), digest),
                     F.when(attempt > 0, _redraw(F.repeat(F.lit("x"), attempt + 3), F.reverse(digest))).otherwise(""),
                     F.lit("@"), _redraw(F.lit("xxxxxx"), domain), F.lit(".example."),
                     F.when(top == "", "org").otherwise(top))
    drawn = _redraw(known, digest)
    card = F.concat(F.left(known, F.lit(1)), F.substring(drawn, F.lit(2), F.length(known) - 2))
    phone = F.concat((_number(digest, 23, 8) + 2).cast("string"), F.substring(drawn, F.lit(2), F.length(known)))
    longer = F.when(attempt > 0, _redraw(F.repeat(F.lit("x"), attempt), F.reverse(digest))).otherwise("")
    address = F.concat_ws(".", *[(_number(digest, i, 223 if i == 0 else 254) + 1).cast("string") for i in range(4)])
    return (F.when(kind == "email", email).when(kind == "card", F.concat(card, _luhn_digit(card)))
            .when(kind == "phone", phone).when(kind == "address", address).when(kind == "secret", F.concat(drawn, longer))
            .otherwise(_name_surrogate(kind, known, digest, attempt)))


def restore(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of one spelling of its entity."""
    digits = F.concat(F.left(_digits(entity), F.length(_digits(entity)) - F.length(surrogate)), surrogate)
    chars = F.split(entity, "")
    # Each digit's place among the digits is the number of digits up to it.
    laid_out = F.array_join(F.transform(chars, lambda char, i: F.when(char.rlike("[0-9]"), F.substring(
        digits, F.length(_digits(F.substring(entity, F.lit(1), i + 1))), F.lit(1))).otherwise(char)), "")
    return (F.when(kind.isin("phone", "card"), laid_out)
            .when(kind == "email", F.concat(F.regexp_extract(entity, MARKS, 0), surrogate))
            .when(kind == "secret", F.replace(entity, _secret(entity), surrogate))
            .when(kind == "name", F.concat_ws(" ", F.substring_index(entity, " ", 1), surrogate)).otherwise(surrogate))


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """(kind, known, surrogate) for distinct rows of ``found`` (kind, known), all surrogates distinct.

    Names that differ in their title alone share one. Every name with the same family name gets the
    same surrogate of it.
    """
    names = name_parts(found.where("kind = 'name'"))
    parts = [names.where(F.col(part).isNotNull()).select(F.lit(part).alias("kind"), F.col(part).alias("known")).distinct()
             for part in ("family", "given")]
    settled = settle_draws(found.where("kind <> 'name'").unionByName(parts[0]).unionByName(parts[1]), key)
    drawn = lambda part: settled.where(F.col("kind") == part).select(
        F.col("known").alias(part), F.col("surrogate").alias(f"new_{part}"))
    # Each part of a double name gets its capital and, for a woman's Cyrillic name, its ending.
    family = F.replace(F.initcap(F.replace("new_family", F.lit("-"), F.lit(" "))), F.lit(" "), F.lit("-"))
    family = F.when(F.col("feminine"), F.regexp_replace(family, r"(?<=\p{IsCyrillic})(?=-|$)", "а")).otherwise(family)
    named = names.join(drawn("family"), "family").join(drawn("given"), "given", "left").select(
        F.lit("name").alias("kind"), "known",
        F.concat_ws(" ", F.substring_index("new_given", " ", 1), family).alias("surrogate"))
    return settled.where(~F.col("kind").isin("family", "given")).unionByName(named)


def settle_draws(found: DataFrame, key: str) -> DataFrame:
    """(kind, known, surrogate) with distinct surrogates for distinct (kind, known).

    Where several draw the same surrogate, the first by attempt and form keeps it. The others, and
    all that drew a form found in the corpus, draw again.
    """
    spark = found.sparkSession
    path = scratch_path(spark, "entities")
    found.withColumn("attempt", F.lit(0)).write.parquet(path)
    while True:
        table = spark.read.parquet(path).withColumn("surrogate", draw(F.col("kind"), F.col("known"), F.col("attempt"), key))
        keeper = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "known")).alias("keeper"))
        real = table.select("kind", F.col("known").alias("surrogate"), F.lit(True).alias("real"))
        judged = (table.join(keeper, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left")
                  .withColumn("again", F.col("real").isNotNull() | (F.col("keeper.known") != F.col("known"))))
        path = scratch_path(spark, "entities")
        judged.select("kind", "known", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"), "again",
                      "surrogate").write.parquet(path)
        result = spark.read.parquet(path)
        if not result.where("again").head(1):
            return result.select("kind", "known", "surrogate")


def own_key() -> str:
    """The key in the environment variable SURROGATE_KEY, or else a random one that is never used again."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def replace_entities(docs: DataFrame, key: str | None = None, count: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of findings in the column ``count``.

    Without a key that of :func:`own_key` is taken.
    """
    spark, columns, key = docs.sparkSession, [c for c in docs.columns if c != count], key or own_key()
    pattern = F.lit(ENTITY)
    entities = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", pattern, F.lit(0)))
    marked = docs.select(*columns, F.coalesce(entities, F.array()).alias("_found"))
    places = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"),
                         F.posexplode(entities).alias("_at", "entity")).distinct()
    path = scratch_path(spark, "findings")
    kind = _kind(F.col("entity"))
    (places.withColumn("kind", kind).withColumn("known", canonical(F.col("kind"), F.col("entity")))
     .write.parquet(path))
    places = spark.read.parquet(path)
    surrogates = assign_surrogates(places.select("kind", "known").distinct(), key)
    drawn = (places.join(surrogates, ["kind", "known"])
             .withColumn("new", restore(F.col("kind"), F.col("entity"), F.col("surrogate")))
             .groupBy("_id", "_hash").agg(F.sort_array(F.collect_list(F.struct("_at", "new"))).alias("_new")))
    pieces = F.zip_with(F.split("text", ENTITY, -1), F.col("_new.new"),
                        lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    hit = (marked.where(F.size("_found") > 0).withColumn("_text", F.xxhash64("text"))
           .join(drawn, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
           .withColumn("text", F.array_join(pieces, "")))
    clean = marked.where(F.size("_found") == 0)
    out = [*columns, F.size("_found").cast("long").alias(count)]
    return clean.select(*out).unionByName(hit.select(*out))


def document_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return replace_entities(docs.select("doc_id", "text"))


def hide_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data replaced; the columns stay as they are."""
    return replace_entities(docs, key, "_n_found").select(*docs.columns)
