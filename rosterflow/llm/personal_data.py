"""Personal data in text: fixed formats, and identifiers that stand where those do.

Addresses, card and phone numbers of known formats are the seeds. Words that seeds
follow are patterns. A pattern is trusted as far as what follows it, anywhere in
the corpus, is known to be an identifier; an unknown identifier is trusted as far
as the patterns it follows are. Both are scored in turn over the graph of patterns
and identifiers, and trusted patterns report what the fixed formats miss. All
steps are DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.rows import doc_of, located, possibly_in
from rosterflow.session import run_folder
from rosterflow.sources.tables import read_table

# Formats by kind. All repetitions are possessive and none starts inside a run that
# it would have taken whole, so each text is read once, whatever it holds.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
# A word and, after spaces, one that has a digit or an at sign: a pattern and a possible identifier.
MENTION = r"(?<!\S)\S++\x20++(?=[^\s0-9@]*+[0-9@])\S++"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# A pattern needs so many different known identifiers, and reports where it is trusted so far.
SUPPORT, TRUSTED = 5, 0.8
ROUNDS = 3
SHORTEST_IDENTIFIER = 6


def matches(text: str, pattern: str, where: str = "true") -> Column:
    """Start, end and value of the matches of ``pattern`` in column ``text``, in characters.

    The pieces between matches give their places; ``where`` drops matches ``m``."""
    pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""filter(aggregate(
        zip_with(split({text}, '{pattern}', -1), regexp_extract_all({text}, '{pattern}', 0), (gap, hit) -> struct(gap, hit)),
        struct(0 AS at, cast(array() AS array<struct<start: int, end: int, value: string>>) AS out),
        (a, x) -> struct(a.at + length(x.gap) + coalesce(length(x.hit), 0) AS at, if(x.hit IS NULL, a.out, concat(a.out, array(
            struct(a.at + length(x.gap) AS start, a.at + length(x.gap) + length(x.hit) AS end, x.hit AS value)))) AS out),
        a -> a.out), m -> {where})""")


def known_formats(docs: DataFrame) -> DataFrame:
    """Adds a column of matches for each of :data:`KINDS`, and ``mentions`` of possible identifiers."""
    digits = "regexp_replace(m.value, '[^0-9]', '')"
    none = "cast(array() AS array<struct<start: int, end: int, value: string>>)"
    found = {
        "email": ("contains(text, '@')", matches("text", EMAIL)),
        "ip": ("digits", matches("text", IP, f"m.value RLIKE '^{BYTE}([.]{BYTE}){{3}}$'")),
        "card": ("digits", matches("text", CARD, f"length({digits}) BETWEEN 16 AND 19 AND luhn_check({digits})")),
        "phone": ("contains(text, '+')", matches("text", PHONE, f"length({digits}) BETWEEN 8 AND 15")),
        "mentions": ("digits OR contains(text, '@')", matches("text", MENTION)),
    }
    docs = docs.withColumn("digits", F.expr("text RLIKE '[0-9]'"))
    return docs.select("*", *(F.when(F.expr(test), spans).otherwise(F.expr(none)).alias(kind) for kind, (test, spans) in found.items()))


def trusted_patterns(mentions: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """``pattern`` and ``trust`` of the words that identifiers follow.

    ``mentions`` has ``pattern``, ``value`` and ``known``. What a pattern is
    followed by is counted over all texts: a word like "the" precedes some
    identifiers, but mostly other words, and so earns no trust."""
    spark = docs.sparkSession
    seen = mentions.where("known").groupBy("pattern").agg(F.count_distinct("value").alias("values")).where(F.col("values") >= SUPPORT)
    seen.write.parquet(f"{folder}/seen")
    seen = spark.read.schema("pattern STRING, values BIGINT").parquet(f"{folder}/seen")
    # Only words that may be patterns are counted, in each task before they are shuffled.
    words = possibly_in(docs.select(F.explode(F.split("text", r"\s+")).alias("pattern")), seen, "pattern")
    patterns = words.groupBy("pattern").agg(F.count("*").alias("uses")).join(seen, "pattern").select("pattern", "uses")
    patterns.write.parquet(f"{folder}/patterns")
    patterns = spark.read.schema("pattern STRING, uses BIGINT").parquet(f"{folder}/patterns")
    edges = mentions.join(patterns, "pattern").groupBy("pattern", "uses", "value").agg(
        F.count("*").alias("n"), F.max(F.col("known").cast("double")).alias("seed"))
    edges.write.parquet(f"{folder}/graph")
    edges = spark.read.schema(edges.schema).parquet(f"{folder}/graph")
    values = edges.groupBy("value").agg(F.max("seed").alias("trust"))
    for turn in range(ROUNDS):
        scored = edges.join(values, "value").groupBy("pattern").agg(
            F.least(F.lit(1.0), F.sum(F.col("n") * F.col("trust")) / F.max("uses")).alias("trust"))
        scored.write.parquet(f"{folder}/trust-{turn}")
        scored = spark.read.schema("pattern STRING, trust DOUBLE").parquet(f"{folder}/trust-{turn}")
        values = edges.join(scored, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.max("trust")).alias("trust"))
    return scored


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each row of ``docs``.

    Columns: ``place`` (see ``rows.located``), ``doc_id``, and for each of
    :data:`KINDS` and for ``other``, what only patterns found, an array of start,
    end and value in order. Matches of a kind do not overlap. Null and empty
    texts have none; repeated rows are each reported and count each as a use of a
    pattern, but a value counts once. An empty table gives no rows."""
    spark = docs.sparkSession
    folder = run_folder(spark, "personal-data")
    docs = located(docs).select("place", "doc_id", "text")
    found = known_formats(docs).drop("text", "digits")
    found.write.parquet(f"{folder}/found")
    found = spark.read.schema(found.schema).parquet(f"{folder}/found")

    base = F.concat(*KINDS)
    mention = found.select("place", base.alias("base"), F.explode("mentions").alias("m")).select(
        "place", "base", F.regexp_extract("m.value", r"^\S+", 0).alias("pattern"),
        F.regexp_replace(F.regexp_extract("m.value", r"\S+$", 0), r"^[\"'(\[<]+", "").alias("last"), F.col("m.end").alias("stop"))
    mention = mention.withColumn("value", F.regexp_replace("last", r"[\p{Punct}]+$", "")).withColumn(
        "start", F.col("stop") - F.length("last")).withColumn("end", F.expr("start + length(value)")).withColumn(
        "known", F.expr("exists(base, b -> b.start < end AND start < b.end)")).drop("base", "last", "stop").where(
        F.length("value") >= F.when(F.col("known"), 1).otherwise(SHORTEST_IDENTIFIER))
    mention.write.parquet(f"{folder}/mentions")
    mention = spark.read.schema(mention.schema).parquet(f"{folder}/mentions")

    trusted = trusted_patterns(mention, docs, folder).where(F.col("trust") >= TRUSTED)
    other = mention.where("NOT known").join(trusted, "pattern", "left_semi").groupBy("place").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "value"))).alias("other"))
    return found.drop("mentions").join(other, "place", "left").withColumn(
        "other", F.coalesce("other", F.expr("cast(array() AS array<struct<start: int, end: int, value: string>>)")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document in the table ``documents``: how much of each
    fixed format, a digest of that, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*(listed(kind) for kind in KINDS))
    return found.select(
        doc_of("place").alias("doc_id"), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("other")), ",").alias("spans"))
