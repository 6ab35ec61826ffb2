"""Replace personal data and secrets by keyed surrogates.

Detected are e-mail addresses, IPv4 addresses, telephone and payment card
numbers, credentials, and personal names (known given names, and the family
names after them or after a form of address). Every entity gets one
surrogate in the whole corpus, derived from a secret key, so mentions of the
same entity still agree (coreference) and different entities still differ:
clashing surrogates, and surrogates that are somebody's real data, are drawn
again. A surrogate keeps the type and format of what it replaces: separators,
lengths and country codes of numbers, the top-level domain of addresses, the
script of names and the gender of given names.

Everything is built from DataFrame functions. Only entities are shuffled,
and of the documents only those that hold any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.common import read, saved

DRAWS_PER_LENGTH = 8  # after so many clashes a format is taken to be full, and surrogates grow by a digit

# Common given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Maria Sophie Laura Julia Emma Elena Carmen Claire Camille Heike Ursula Jennifer "
                         "Elizabeth Patricia Susan Isabelle Lucía Mónica Renée Sabine Katharina Dolores Margaret",
    ("latin", "male"): "Thomas Michael Peter Daniel David James Robert William Carlos Javier Miguel Pierre "
                       "Jacques François Hans Jürgen Klaus Stefan Andrés José Antoine Richard Joseph Charles",
    ("cyrillic", "female"): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    ("cyrillic", "male"): "Иван Пётр Сергей Алексей Дмитрий Андрей Николай Михаил Владимир Павел",
    ("greek", "female"): "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική",
    ("greek", "male"): "Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Βασίλης",
}
# Forms of address that a family name follows.
ADDRESSES = "Mr Mr. Mrs Mrs. Ms Ms. Dr Dr. Herr Frau Señor Señora Sr. Sra. Monsieur Madame Mme"
# Syllables that surrogate family names are made of, by script: 16 each.
SYLLABLES = {
    "latin": "ba del fen gar hol kam lin mar nor pel ros san tor val wen zim",
    "cyrillic": "ба вел гор дан жук зим кар лов мир ник пол рос сам тар фед шин",
    "greek": "βα γερ δημ ζαν θεο καλ λαμ μαν νικ παπ ρου σαρ ταν φιλ χατ ψαλ",
}
# Ends of the names that credentials are assigned to, in any case: DB_PASSWORD, clientSecret and the like.
CREDENTIALS = "password passwd passphrase pwd secret token api[_-]?key access[_-]?key secret[_-]?key private[_-]?key account[_-]?key"

_ALL_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": rf'(?<=[=:]["\' ]{{0,2}})(?<=(?i:{CREDENTIALS.replace(" ", "|")})["\']?\s?[=:]\s?["\']?)[A-Za-z0-9+/_-]{{8,}}',
    "access_key": r"(?<![\p{L}\d])AKIA[A-Z0-9]{16}(?![\p{L}\d])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\p{L}\d])(?:\+(?=(?:[ .()-]{0,2}\d){7})\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,4}"
             r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "given": rf"(?=\p{{Lu}})(?:{_ALL_GIVEN})(?!\p{{L}})",
    "family": rf"(?=\p{{Lu}}\p{{Ll}})(?<=(?<!\p{{L}})(?:{_ALL_GIVEN}|{ADDRESSES.replace('.', chr(92) + '.').replace(' ', '|')}) )"
              r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?!\p{L})",
}
# Entities start where a word or number starts, which spares most positions of a text the alternatives.
_ENTITY = r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}._%+(/-])(?:" + "|".join(_PATTERNS.values()) + ")"

# What every text with an entity holds, found much faster: a sign of an address, number or credential, or a name.
_SIGN = r"[0-9@=:]"
_NAME = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_ALL_GIVEN}|{ADDRESSES.replace('.', '').replace(' ', '|')})(?!\p{{L}})"


def _kind(mention: Column) -> Column:
    """The type of a mention found by the joint pattern."""
    digits = F.regexp_replace(mention, r"\D", "")
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(mention.rlike(r"^[+(]|^\d{3}[ .-]\d{3}[ .-]\d{4}$"), "phone")
        .when(mention.rlike(r"^\d[\d -]*$") & F.length(digits).between(13, 19), "card")
        .when(mention.rlike(r"^AKIA[A-Z0-9]{16}$"), "access_key")
        .when(mention.rlike(f"^(?:{_ALL_GIVEN})$"), "given")
        .when(mention.rlike(r"^\p{Lu}\p{Ll}+(-\p{Lu}\p{Ll}+)?$"), "family")
        .otherwise("secret")
    )


def _entity(kind: Column, mention: Column) -> Column:
    """What all spellings of one entity have in common."""
    return (
        F.when(kind.isin("phone", "card"), F.regexp_replace(mention, r"[^+\d]", ""))
        .when(kind.isin("email", "family"), F.lower(mention))
        .otherwise(mention)
    )


def _filled(text: Column, stream: Column, letters: str) -> Column:
    """Each digit and letter of ``text`` replaced by the next of a hexadecimal stream."""
    digits = F.translate(stream, "abcdef", "135792")
    lower = F.translate(stream, "0123456789abcdef", letters)

    def fill(char: Column, at: Column) -> Column:
        here = at % F.length(stream) + 1
        return (F.when(char.rlike(r"\d"), digits.substr(here, F.lit(1)))
                .when(char.rlike(r"\p{Lu}"), F.upper(lower.substr(here, F.lit(1))))
                .when(char.rlike(r"\p{L}"), lower.substr(here, F.lit(1)))
                .otherwise(char))

    return F.array_join(F.transform(F.split(text, ""), fill), "")


def _family_name(entity: Column, stream: Column) -> Column:
    """Five syllables in the script of the entity, one for each hexadecimal digit."""

    def spoken(syllables: str) -> Column:
        parts = F.array(*[F.lit(s) for s in syllables.split()])
        return F.concat(*[F.element_at(parts, (F.conv(stream.substr(i, 1), 16, 10).cast("int") + 1)) for i in range(1, 6)])

    return (F.when(entity.rlike(r"\p{IsCyrillic}"), spoken(SYLLABLES["cyrillic"]))
            .when(entity.rlike(r"\p{IsGreek}"), spoken(SYLLABLES["greek"]))
            .otherwise(spoken(SYLLABLES["latin"])))


def _given_name(entity: Column, key: str) -> Column:
    """The name after this one in its list, the list being in an order the key decides."""
    result = F.lit(None).cast("string")
    for names in GIVEN_NAMES.values():
        listed = F.array_sort(F.array(*[F.struct(F.sha2(F.concat(F.lit(key), F.lit(n)), 256).alias("h"),
                                                 F.lit(n).alias("n")) for n in names.split()]))["n"]
        at = F.array_position(listed, entity)
        result = F.when(at > 0, F.element_at(listed, (at % len(names.split()) + 1).cast("int"))).otherwise(result)
    return result


def _surrogate(kind: Column, entity: Column, draw: Column, key: str) -> Column:
    """The surrogate of an entity at a given draw; it is longer than the entity after many of them."""
    stream = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, draw.cast("string"), entity), 256)
    octets = [(F.conv(stream.substr(1 + 2 * i, 2), 16, 10).cast("int") % 223 + 1).cast("string") for i in range(4)]
    country = F.regexp_extract(entity, r"^(\+\d|\d|)", 1)
    host = F.regexp_extract(entity, r"^(.*)(\.[^.]+)$", 1)
    top = F.regexp_extract(entity, r"^(.*)(\.[^.]+)$", 2)
    longer = F.when(draw > 3, F.translate(stream.substr(40, 8), "0123456789", "ghijklmnop")).otherwise("")
    more = F.translate(stream.substr(F.lit(1), F.floor(draw / DRAWS_PER_LENGTH).cast("int")), "abcdef", "135792")
    found = (
        F.when(kind == "email", F.concat(longer, _filled(host, stream, "abcdefghiklmnoprs"), top))
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind.isin("phone", "card"),
              F.concat(country, _filled(F.substring(entity, F.length(country) + 1, F.length(entity)), stream, "a" * 16)))
        .when(kind == "access_key", F.concat(entity.substr(1, 4), _filled(entity.substr(5, 16), stream, "bcdfghjklmnpqrst")))
        .when(kind == "given", _given_name(entity, key))
        .when(kind == "family", F.concat(_family_name(entity, stream), F.when(draw > 3, longer).otherwise("")))
        .otherwise(_filled(entity, stream, "abcdefabcdefabcd"))
    )
    return F.when(kind.isin("phone", "card", "access_key", "secret"), F.concat(found, more)).otherwise(found)


def _written_like(kind: Column, mention: Column, surrogate: Column) -> Column:
    """A surrogate in the spelling of one mention: its separators and capitals."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))
    plain = F.regexp_replace(surrogate, r"\D", "")

    def step(state: Column, char: Column) -> Column:
        digit = char.rlike(r"\d")
        return F.struct((state["at"] + digit.cast("int")).alias("at"),
                        F.concat(state["out"], F.when(digit, plain.substr(state["at"], F.lit(1))).otherwise(char)).alias("out"))

    return (F.when(kind.isin("phone", "card"), F.aggregate(F.split(mention, ""), start, step, lambda s: F.concat(s["out"], plain.substr(s["at"], F.length(plain)))))
            .when(kind == "family", F.initcap(surrogate)).otherwise(surrogate))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, surrogate`` for distinct entities, no surrogate given twice.

    A surrogate that two entities drew stays with the one that sorts first;
    the others draw again, as do entities whose surrogate is an entity of the
    corpus. When a format has no free values left, surrogates grow. Given names trade places within their lists, which never clashes.
    """
    drawn = saved(entities.withColumn("draw", F.lit(0)).withColumn(
        "surrogate", _surrogate(F.col("kind"), F.col("entity"), F.lit(0), key)), "surrogates")
    real = entities.select("kind", F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("owner"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn(
            "again", (F.col("kind") != "given") & ((F.col("entity") != F.col("owner")) | F.col("real").isNotNull()))
        if judged.where("again").limit(1).isEmpty():
            return drawn.drop("draw")
        draw = F.col("draw") + F.col("again").cast("int")
        drawn = saved(judged.withColumn("draw", draw).select("kind", "entity", "draw", F.when(
            F.col("again"), _surrogate(F.col("kind"), F.col("entity"), F.col("draw"), key)
        ).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in place of the personal data in ``text_col``.

    A last column ``n_replaced`` counts the mentions replaced (an own column
    of that name is replaced too). Texts without such data, empty and null
    texts stay as they are. Rows are kept one for one, repeated ones too.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    text, rest = F.col("text"), [c for c in columns if c != text_col]
    # The table's other columns travel as one, so that none can clash with those made here.
    rows = docs.select(F.struct(F.lit(0), *rest).alias("row"), F.col(text_col).alias("text"))
    whole = lambda new: [new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in columns]
    holds = F.coalesce((text.rlike(_SIGN) | text.rlike(_NAME)) & text.rlike(_ENTITY), F.lit(False))
    held = rows.where(holds)
    mentions = saved(
        held.select(F.xxhash64(text).alias("hash"), F.explode(F.regexp_extract_all(text, F.lit(_ENTITY), 0)).alias("mention"))
        .distinct().withColumn("kind", _kind(F.col("mention")))
        .withColumn("entity", _entity(F.col("kind"), F.col("mention"))), "mentions")
    table = surrogate_table(mentions.select("kind", "entity").distinct(), key)
    # A map for each distinct text: its size is bounded by the text's.
    maps = mentions.join(table, ["kind", "entity"]).groupBy("hash").agg(F.map_from_entries(F.collect_list(F.struct(
        "mention", _written_like(F.col("kind"), F.col("mention"), F.col("surrogate"))))).alias("map"))
    between = F.split(text, _ENTITY, -1)
    found = F.regexp_extract_all(text, F.lit(_ENTITY), 0)
    rebuilt = F.array_join(F.transform(F.arrays_zip(between.alias("b"), found.alias("f")), lambda p: F.concat(
        p["b"], F.coalesce(F.element_at(F.col("map"), F.coalesce(p["f"], F.lit(""))), F.lit("")))), "")
    changed = held.withColumn("hash", F.xxhash64(text)).join(maps, "hash").select(*whole(rebuilt), F.size(found).alias("n_replaced"))
    return changed.unionByName(rows.where(~holds).select(*whole(text), F.lit(0).alias("n_replaced")))


def document_surrogates(spark: SparkSession, root: str, key: str = "corpus") -> DataFrame:
    """Every document's text with surrogates for personal data, and how many were put in."""
    return pseudonymize(read(spark, root, "documents").select("doc_id", "text"), key)


def with_surrogates(docs: DataFrame, key: str = "corpus") -> DataFrame:
    """``docs`` with surrogates for personal data, ``n_chars`` counting the new text."""
    others = F.struct(F.lit(0), *[c for c in docs.columns if c != "text"]).alias("others")
    changed = pseudonymize(docs.select(others, "text"), key)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[(new[c] if c in new else F.col("others")[c]).alias(c) for c in docs.columns])
