"""Personal data in documents replaced by consistent surrogates, with DataFrame functions only.

A surrogate depends on a key and the entity alone: one person, number or address has the
same surrogate in every document (coreference), without a lookup and however it is
written: with or without a dot after the title, spaces or dashes. It has the type and
format of the original: digits stand for digits, letters for letters of the same case,
addresses are valid but reserved, and names match the gender and script of the original.

Two entities could get the same surrogate, or a surrogate could be someone's real data.
All distinct entities are checked for this, and those that collide are drawn again until
every surrogate is unique. The few exceptions are joined to the documents they occur in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.session import job_dir, read_table

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н"
# A capitalised part of a name, double names and particles included, or an initial.
NAME_PART = r"(?:(?:von|van|der|den|de|del|di|da|la|le) ){0,3}\p{Lu}(?:\.(?= ?\p{Lu})|(?:\p{L}+|(?=['’]))(?:['’-]\p{Lu}\p{L}+)*+)"
# Phone numbers: international ones in the common and in any other grouping, then national ones with an area code or a leading zero.
PHONES = [
    r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{3,4}(?!\d)",
    r"(?<![\w+])\+(?=(?:[ ().-]{0,3}\d){8})\d{1,3}[ .-]?(?:\(0\)[ .-]?)?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<![\w+./-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\w|[.-]\d)",
    r"(?<![\w+./-])(?!\d\d[ ./-]\d\d[ ./-]\d{4}(?!\d))(?=\(?\d(?:[ ()./-]{0,2}\d){8})\(?0\d{1,4}\)?[ ./-]{1,2}\d{2,8}(?:[ .-]\d{2,4}){0,4}(?!\w|[.-]\d)",
]
# Entity types and their patterns; none matches an empty string. Repeated groups are possessive or
# bounded, as Java's matcher needs stack for every other repetition.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}",
    "phone": "|".join(PHONES),
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "number": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?!\w)",
    "secret": r"(?<!\w)[0-9A-Fa-f]{32,}(?!\w)",
    "name": rf"(?<!\w)(?:{FEMALE}|{MALE})\.? {NAME_PART}(?: ?{NAME_PART})*+",
}
ENTITY = "|".join(PATTERNS.values())
SEPARATORS = " ()./-"
IP_ADDRESS = r"^\d{1,3}(\.\d{1,3}){3}$"
# Country codes, which are kept however the number is grouped.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Surrogate first names by script and gender.
NAMES = {
    ("latin", "female"): ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
    ("latin", "male"): ["Adam", "David", "Hugo", "Jonas", "Lukas", "Martin", "Oscar", "Samuel"],
    ("cyrillic", "female"): ["Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"],
    ("cyrillic", "male"): ["Антон", "Борис", "Иван", "Лев", "Максим", "Олег", "Павел", "Сергей"],
}
ENDINGS = {"latin": ["berg", "dal", "holm", "land", "mont", "rand", "sen", "vik"], "cyrillic": ["бин", "вич", "дин", "ков", "лин", "нов", "рин", "тов"]}


def _pick(names: list[str], seed: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, names)), (F.pmod(seed, F.lit(len(names))) + 1).cast("int"))


def normalised(entity: Column) -> Column:
    """The same text for all ways to write an entity: numbers without separators, titles without a dot."""
    number = entity.rlike(r"^[+(\d][\d ()./-]*$") & ~entity.rlike(IP_ADDRESS)
    title = entity.rlike(rf"^(?:{FEMALE}|{MALE})\. ")
    return F.when(number, F.translate(entity, SEPARATORS, "")).when(title, F.regexp_replace(entity, r"^([^.]+)\. ", "$1 ")).otherwise(entity)


def _redrawn(text: Column, seed: Column, hexadecimal: bool = False) -> Column:
    """Every digit and ASCII letter replaced by one of its kind; everything else stays and does not change the others."""

    def redraw(c: Column, i: Column) -> Column:
        draw = F.xxhash64(seed, F.length(F.translate(F.substring(text, F.lit(1), i), SEPARATORS, "")))

        def of(alphabet: str) -> Column:
            return F.substring(F.lit(alphabet), (F.pmod(draw, F.lit(len(alphabet))) + 1).cast("int"), F.lit(1))

        if hexadecimal:
            return F.when(c.rlike("[A-F]"), of("ABCDEF")).when(c.rlike("[a-f]"), of("abcdef")).otherwise(of("0123456789"))
        return F.when(c.rlike("[0-9]"), of("0123456789")).when(c.rlike("[A-Z]"), of("ABCDEFGHJKLMNPQRSTUVWXYZ")).when(
            c.rlike(r"\p{L}"), of("abcdefghijkmnopqrstuvwxyz")
        ).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), redraw), "")


def _mail_domain(entity: Column) -> Column:
    """A domain that is reserved, so nobody's: that of the original's ending, or one below ``.example``."""
    ending = F.lower(F.substring_index(entity, ".", -1))
    return F.when(ending.isin("com", "net", "org"), F.concat(F.lit("example."), ending)).otherwise(F.concat(ending, F.lit(".example")))


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate that ``key`` gives to ``entity`` at this ``attempt``."""
    drawn = F.xxhash64(F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), normalised(entity)), 256))
    # As a variable of a function the seed is computed once, not for every letter.
    return F.element_at(F.transform(F.array(drawn), lambda seed: _surrogate(entity, attempt, seed)), 1)


def _surrogate(entity: Column, attempt: Column, seed: Column) -> Column:
    octets = [F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(256)).cast("string") for i in range(3)]
    country = F.regexp_extract(entity, COUNTRY, 0)
    title = F.regexp_extract(entity, r"^\S+ ", 0)
    gender = F.when(entity.rlike(rf"^(?:{FEMALE})\.? "), "female").otherwise("male")
    script = F.when(entity.rlike(r"\p{IsCyrillic}$"), "cyrillic").otherwise("latin")
    name = F.lit(None).cast("string")
    for (s, g), names in NAMES.items():
        # A first name with two endings: 512 names for each script and gender, and more at later attempts.
        tail = F.concat(_pick(ENDINGS[s], F.xxhash64(seed, F.lit("a"))), _pick(ENDINGS[s], F.xxhash64(seed, F.lit("b"))),
                        F.when(attempt > 3, _pick(ENDINGS[s], F.xxhash64(seed, F.lit("c")))).otherwise(""),
                        F.when(attempt > 6, _redrawn(F.lit("xxxxxx"), seed)).otherwise(""))
        name = F.when((script == s) & (gender == g), F.concat(_pick(names, seed), tail)).otherwise(name)
    return (
        F.when(entity.contains("@"), F.concat(_redrawn(F.substring_index(entity, "@", 1), seed), F.when(attempt > 3, _redrawn(F.lit("x00000000"), seed)).otherwise(""), F.lit("@"), _mail_domain(entity)))
        .when(entity.startswith("+"), F.concat(country, _redrawn(F.substring(entity, F.length(country) + 1, F.length(entity)), seed)))
        .when(entity.rlike(IP_ADDRESS), F.concat_ws(".", F.lit("10"), *octets))
        .when(entity.rlike(r"^[0-9A-Fa-f]{32,}$"), _redrawn(entity, seed, hexadecimal=True))
        .when(entity.rlike(r"^[(\d]"), _redrawn(entity, seed))
        .otherwise(F.concat(title, name))
    )


def redrawn_entities(entities: DataFrame, key: str, max_attempts: int = 50) -> DataFrame:
    """``entity, attempt`` of the distinct normalised ``entities`` whose first surrogate is not unique.

    Of entities with the same surrogate the smallest keeps it. A surrogate that is an
    entity itself is drawn again. Raises if unique surrogates run out.
    """
    spark = entities.sparkSession
    path = f"{job_dir(spark, 'pii')}/attempts"
    drawn = entities.withColumn("attempt", F.lit(0))
    for step in range(max_attempts):
        drawn.withColumn("surrogate", surrogate(F.col("entity"), F.col("attempt"), key)).write.parquet(f"{path}/step={step}")
        now = spark.read.parquet(f"{path}/step={step}")
        # Whoever has held a surrogate for longer keeps it, so this settles.
        holders = now.groupBy("surrogate").agg(F.max(F.struct((-F.col("attempt")).alias("a"), F.xxhash64("entity").alias("h"))).alias("first"), F.count("*").alias("n"))
        shared = now.join(holders.filter("n > 1"), "surrogate").filter((F.col("attempt") != -F.col("first.a")) | (F.xxhash64("entity") != F.col("first.h")))
        real = now.join(entities.select(F.col("entity").alias("surrogate")), "surrogate", "left_semi")
        again = shared.select("entity").unionByName(real.select("entity")).distinct().withColumn("again", F.lit(1))
        if again.isEmpty():
            return now.filter("attempt > 0").select("entity", "attempt")
        drawn = now.join(again, "entity", "left").select("entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))
    raise RuntimeError(f"some entities have no unique surrogate after {max_attempts} attempts; add surrogate names")


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Replace the personal data in ``text_col`` and add the number of replacements as ``n_replaced``.

    All other columns are kept (one named ``n_replaced`` is overwritten). Null and empty
    texts stay as they are, and repeated rows get equal results. ``key`` is a secret:
    whoever has it can tell whether a known entity occurs.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c != "n_replaced"]
    text = F.col(text_col)
    found = F.when(text.rlike(ENTITY), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    path = f"{job_dir(spark, 'pii')}/entities"
    docs.select(F.col(id_col).alias("id"), found.alias("found")).filter("found IS NOT NULL").select("id", F.explode("found").alias("entity")).select("id", normalised(F.col("entity")).alias("entity")).distinct().write.parquet(path)
    occurrences = spark.read.parquet(path)
    exceptions = f"{path}-redrawn"
    redrawn = redrawn_entities(occurrences.select("entity").distinct(), key)
    # A document's own exceptions as a map: bounded by the document. Written first, so that Spark knows the size.
    occurrences.join(redrawn, "entity").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("attempts")).write.parquet(exceptions)
    known = spark.read.parquet(exceptions).select(F.col("id").alias("known_id"), "attempts")
    # The input's columns travel in a struct, where their names can't clash with those used here.
    rows = docs.select(F.struct(*names).alias("row"), F.col(id_col).alias("id"), text.alias("text"), found.alias("found"))
    joined = rows.join(known, F.col("id").eqNullSafe(F.col("known_id")), "left")
    replaced = F.transform("found", lambda e: surrogate(e, F.coalesce(F.element_at("attempts", normalised(e)), F.lit(0)), key))
    between = F.split("text", ENTITY, -1)
    whole = F.array_join(F.zip_with(between, F.concat(replaced, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return joined.select(
        *(F.when(F.col("found").isNotNull(), whole).otherwise(F.col("text")).alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names),
        F.when(F.col("found").isNotNull(), F.size("found")).otherwise(0).cast("long").alias("n_replaced"),
    )


def private_data_surrogates(spark: SparkSession, root: str, key: str = "surrogates") -> DataFrame:
    """All ``documents`` with surrogates for personal data."""
    return replace_private_data(read_table(spark, root, "documents"), key)
