"""Replacing personal data by keyed surrogates of the same type and format.

Every mention is reduced to an identity: a phone number's digits, a mail
address in lower case.  Each identity gets one surrogate, derived from a secret
key, and every mention is rewritten with it in its own format, so mentions of
one person stay linked and different ones stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.session import cut_lineage, fresh_path

MALE = r"Mr|Mister|Herrn?|Monsieur|Señor|Sr|господин"
FEMALE = r"Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|госпожа"
RANK = r"Dra?|Doctor|Professor|Prof|доктор|профессор"
RANKS = rf"(?:\.? (?:{RANK}))*"
NAME = r"\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"

#: Card numbers: 16 digits, and other lengths and groupings that count only if the check digit is right.
CARD = r"\d{16}|\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{13,15}|\d{17,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
#: Phone numbers with a country code; then without, in groups of 3-3-4 digits, in pairs after a zero, and after an area code with a zero.
ABROAD = r"\+\d{1,3}[ .-]?(?:\(0\) ?)?(?:\(\d{2,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
AT_HOME = (
    r"(?:1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]\d{4}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}"
    r"|0\d(?:[ .-]\d{2}){4}|(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,4}"
)

#: Pattern of each kind of personal data.  Names are found by the title before them.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,9}[A-Za-z]{2,}",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    "card": rf"(?<![\w+])(?:{CARD})(?!\w)",
    "phone": rf"(?<!\w)(?:{ABROAD})(?!\w)|(?<!\w|\d[.,/-])(?:{AT_HOME})(?!\w|[.,/-]\d)",
    "man": rf"(?<!\p{{L}})(?:{MALE}){RANKS}{NAME}",
    "woman": rf"(?<!\p{{L}})(?:{FEMALE}){RANKS}{NAME}",
    "person": rf"(?<!\p{{L}})(?:{RANK}){RANKS}{NAME}",
}
ANY = "|".join(KINDS.values())
TITLE = rf"^(?:{MALE}|{FEMALE}|{RANK}){RANKS}\.? "
MOST_ATTEMPTS = 60

#: Country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Given names by gender and script, and the parts that surnames are made of.
GIVEN = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Gustav Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul Robert Simon Tobias Victor",
    ("woman", "latin"): "Alma Berta Clara Diana Emma Flora Greta Helena Irma Julia Karla Laura Marta Nora Olivia Paula Rosa Sonia Tilda Vera",
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Степан Тимур",
    ("woman", "cyrillic"): "Анна Вера Галина Дарья Елена Зоя Инна Ксения Лидия Мария Нина Ольга Полина Раиса Софья Юлия",
}
GIVEN |= {("person", script): f"{GIVEN['man', script]} {GIVEN['woman', script]}" for script in ("latin", "cyrillic")}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe fi ga ge ka ke ko la le lo ma me mo na ne no pa pe ra re ro sa se so ta te to va ve vi wa we za",
    "cyrillic": "ба бе бо ва ве во га го да де до жа за зо ка ко ла ле ло ма ме мо на не но па пе по ра ре ро са се со та те то ха",
}
ENDINGS = {"latin": "n", "cyrillic": "нов"}
#: Surnames that end in an "a" for women only.
FEMININE = r"(?:[оеё]в|[иы]н)а$"
PEOPLE = ("man", "woman", "person")
SLOTS = 64


def _kind(mention: Column) -> Column:
    kind = F.when(mention.contains("@"), "email").when(mention.rlike(rf"^{KINDS['ip']}$"), "ip")
    kind = kind.when(mention.rlike(r"^(?:\D*\d){13}") & mention.rlike(r"^\d"), "card").when(mention.rlike(r"^[+(\d]"), "phone")
    return kind.when(mention.rlike(rf"^(?:{FEMALE})\.? "), "woman").when(mention.rlike(rf"^(?:{RANK})\.? "), "person").otherwise("man")


def _confirmed() -> Column:
    """False for digits that only look like a card number."""
    digits = F.regexp_replace("mention", r"\D", "")
    return (F.col("kind") != "card") | (F.length(digits) == 16) | F.call_function("luhn_check", digits)


def _entities() -> Column:
    """The entities that a mention names, as ``kind`` and ``identity``: what
    all mentions of one entity have in common.  A person's given name and
    surname are entities of their own, so that ``Mr John Smith`` and ``Mr
    Smith`` keep a surname in common, as do relatives."""
    kind, mention = F.col("kind"), F.col("mention")
    digits = F.regexp_replace(mention, r"(?!^\+)\D", "")
    identity = F.when(kind.isin("phone", "card"), digits).when(kind == "email", F.lower(mention)).otherwise(mention)
    name = F.regexp_replace(mention, TITLE, "")
    given, surname = F.when(name.contains(" "), F.substring_index(name, " ", 1)), F.substring_index(name, " ", -1)
    surname = F.when(surname.rlike(FEMININE), surname.substr(F.lit(1), F.length(surname) - 1)).otherwise(surname)
    entity = lambda kind, identity: F.struct(kind.alias("kind"), identity.alias("identity"))
    named = F.array(entity(kind, given), entity(F.lit("surname"), surname))
    return F.filter(F.when(kind.isin(*PEOPLE), named).otherwise(F.array(entity(kind, identity))), lambda e: e["identity"].isNotNull())


def _pick(options: str, salt: str) -> Column:
    """One of the given words, chosen by the entity's seed."""
    names = options.split()
    return F.element_at(F.array(*[F.lit(n) for n in names]), (F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(len(names))) + 1).cast("int"))


def _candidate(attempt: int) -> Column:
    """A surrogate for ``identity``, from ``seed``: digits for digits, letters
    for letters, octets for addresses, a name of the same gender and script.

    Phone numbers keep their country code or first digit.  Cards keep their
    first digit, and valid ones get a valid check digit.  Later attempts draw
    from longer addresses and names.
    """
    longer = attempt // 3
    drawn = (
        "array_join(transform(split(identity, ''), (c, i) -> case"
        f" when kind in ('phone', 'card') and i < greatest(1, length(regexp_extract(identity, r'{COUNTRY}', 0))) then c"
        " when c rlike '[0-9]' then cast(pmod(xxhash64(seed, i), 10) as string)"
        " when c rlike '[a-z]' then char(97 + pmod(xxhash64(seed, i), 26)) else c end), '')"
    )
    octets = "array_join(transform(sequence(1, 4), i -> cast(1 + pmod(xxhash64(seed, i), 254) as string)), '.')"
    body = F.expr(f"substr({drawn}, 1, length(identity) - 1)")
    valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), lambda n: F.call_function("luhn_check", n))
    card = F.when(F.call_function("luhn_check", F.col("identity")), F.get(valid, F.lit(0))).otherwise(F.expr(drawn))
    address = F.concat(F.substring("seed", 1, longer), F.regexp_replace(F.expr(drawn), r"\.[a-z]+$", ".example"))
    value = F.when(F.col("kind") == "email", address).when(F.col("kind") == "ip", F.expr(octets)).when(F.col("kind") == "phone", F.expr(drawn)).when(F.col("kind") == "card", card)
    for script, syllables in SYLLABLES.items():
        written = F.col("identity").rlike(r"\p{IsCyrillic}") == F.lit(script == "cyrillic")
        surname = F.initcap(F.concat(*[_pick(syllables, f"surname {i}") for i in range(3 + longer)], F.lit(ENDINGS[script])))
        value = value.when((F.col("kind") == "surname") & written, surname)
        for gender in PEOPLE:
            given = F.concat(_pick(GIVEN[gender, script], "given"), *[_pick(syllables, f"given {i}") for i in range(attempt)])
            value = value.when((F.col("kind") == gender) & written, given)
    return value


def assign(identities: DataFrame, key: str) -> DataFrame:
    """Give every distinct ``kind, identity`` a surrogate of its own.

    Candidates that meet another entity's surrogate, or a real identity, are
    drawn again until none is left; the entity whose seed is smallest keeps a
    contested one.
    """
    real = identities.select("kind", F.col("identity").alias("surrogate"))
    open_ones, done, attempt = identities, None, 0
    while attempt < MOST_ATTEMPTS:
        seed = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "identity", F.lit(str(attempt))), 256)
        drawn = open_ones.withColumn("seed", seed).withColumn("surrogate", _candidate(attempt))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("seed").alias("first")).join(real, ["kind", "surrogate"], "left_anti")
        if done is not None:
            first = first.join(done, ["kind", "surrogate"], "left_anti")
        won = drawn.join(first, ["kind", "surrogate"], "left").withColumn("won", F.coalesce(F.col("seed") == F.col("first"), F.lit(False)))
        won = cut_lineage(won.select("kind", "identity", "surrogate", "won"), "surrogates")
        fresh = won.where("won").drop("won")
        done = fresh if done is None else done.union(fresh)
        open_ones = won.where("not won").select("kind", "identity")
        if open_ones.isEmpty():
            return done
        attempt += 1
    raise ValueError("too many entities for the number of possible surrogates of their format")


def _rendered() -> Column:
    """The surrogates of a mention's entities in its format: digits take the
    places of its digits, capital letters stay capital, titles stay."""
    poured = (
        "aggregate(split(mention, ''), named_struct('n', 0, 'out', ''), (a, c) -> if(c rlike '[0-9]',"
        " named_struct('n', a.n + 1, 'out', concat(a.out, substr(replace(last, '+', ''), a.n + 1, 1))), named_struct('n', a.n, 'out', concat(a.out, c))), a -> a.out)"
    )
    upper = (F.col("kind") == "email") & (F.col("mention") == F.upper("mention"))
    ending = F.when(F.col("mention").rlike(FEMININE), "а").otherwise("")
    named = F.concat(F.regexp_extract("mention", TITLE, 0), F.coalesce(F.concat("given", F.lit(" ")), F.lit("")), "last", ending)
    value = F.when(F.col("kind").isin("phone", "card"), F.expr(poured)).when(upper, F.upper("last"))
    return value.when(F.col("kind").isin(*PEOPLE), named).otherwise(F.col("last"))


def _values(mentions: DataFrame, key: str) -> DataFrame:
    """What replaces each distinct ``mention``; digits that only look like a
    card number have no row."""
    known = mentions.select("mention").distinct().withColumn("kind", _kind(F.col("mention"))).where(_confirmed())
    entities = cut_lineage(known.select("mention", F.col("kind").alias("as"), F.inline(_entities())), "entities")
    chosen = assign(entities.select("kind", "identity").distinct(), key)
    given = F.col("kind").isin(*PEOPLE)
    both = [F.max(F.when(~given, F.col("surrogate"))).alias("last"), F.max(F.when(given, F.col("surrogate"))).alias("given")]
    values = entities.join(chosen, ["kind", "identity"]).groupBy("mention", F.col("as").alias("kind")).agg(*both)
    return values.select("mention", _rendered().alias("value"))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace mail and IP addresses, card and phone numbers, and names after a
    title in every text.

    Returns ``docs`` with the text replaced, all other columns unchanged, and a
    new last column ``n_replaced``, which takes the place of one of that name.
    Texts without personal data, null and empty ones included, stay as they
    are.  Equal mentions get equal surrogates in all rows.

    Texts are searched once.  Only rows that mention something are shuffled;
    they meet the values of frequent mentions in one of 64 slots.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "mentions")
    found = F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(ANY), F.lit(0))
    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row"), found.alias("found"))
    rows = rows.withColumn("private", F.coalesce(F.size("found"), F.lit(0)) > 0)
    rows.write.partitionBy("private").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    private = rows.where("private")

    slot = F.pmod("id", F.lit(SLOTS)).alias("slot")
    mentions = private.select("id", slot, F.posexplode("found").alias("place", "mention"))
    values = mentions.select("mention", "slot").distinct().join(_values(mentions, key), "mention")
    values = mentions.join(values, ["mention", "slot"], "left").groupBy("id")
    replaced = F.sort_array(F.collect_list(F.struct("place", F.coalesce("value", "mention").alias("value"))))
    values = values.agg(replaced["value"].alias("values"), F.count("value").cast("int").alias("n"))

    between = F.split(F.col("row")[text_col].cast("string"), ANY, -1)
    text = F.array_join(F.zip_with(between, "values", lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    private = private.join(values, "id").select(F.col("row").withField(f"`{text_col}`", text).withField("n_replaced", F.col("n")).alias("row"))
    clean = rows.where("not private").select(F.col("row").withField("n_replaced", F.lit(0)).alias("row"))
    return clean.union(private).select("row.*")


def private_documents(spark: SparkSession, folder: str, key: str = "docweave") -> DataFrame:
    """Every document of ``folder`` with its personal data replaced."""
    return pseudonymize(spark.read.parquet(f"{folder}/documents.parquet"), key).select("doc_id", "text", "n_replaced")
