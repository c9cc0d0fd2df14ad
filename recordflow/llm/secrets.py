"""Credentials in documents, with a random forest that removes false positives.

Candidates are long runs of key-like characters that hold a digit. Each is described by
its length, its character transitions, how far ordinary words cover it, the document's
path and the neighbouring words; a random forest trained on labelled findings then
tells secrets from host names, numbers and identifiers. Everything runs as DataFrame
expressions and Spark's own forest, without Python on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.sources.tables import read_table

#: Key-like characters, and the "=" that pad a value's end instead of assigning the next.
KEY = r"[A-Za-z0-9_+/.\-]"
PADDED = r"(?![\"'`]?[A-Za-z0-9_+/=.\-])"
#: A candidate: 16 or more key-like characters in a row with their padding, one of them a digit. It never holds the name that it is assigned to.
CANDIDATE = rf"(?<!{KEY})(?={KEY}{{16}}|{KEY}{{15}}={PADDED}|{KEY}{{14}}=={PADDED})[A-Za-z_+/.\-]*+[0-9]{KEY}*+(?:={{1,2}}{PADDED})?+"
#: Words that name a credential, and words that ordinary identifiers, addresses and placeholders consist of.
CREDENTIAL_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
ORDINARY_WORDS = "example|sample|test|dummy|your|changeme|placeholder|mail|user|name|host|local|index|image|file|page|version|data|www|http|com|org|net|html"
TEST_PATHS = r"(?i)(test|example|sample|mock|fixture|doc)"
WHITE = r"[ \t\n\r\f\x0B]+"
#: What may stand between two values of a list, and candidates in a row that only this parts.
BETWEEN = r"[\\\"'`\])}]{0,4}\s?[,;|]\s?[\\\"'`\[({]{0,4}"
LISTED = f"{CANDIDATE}(?:{BETWEEN}{CANDIDATE})*+"
#: Most characters before a candidate that describe it.
LEAD = 80

FEATURES = ["length", "digit_share", "upper_share", "distinct_share", "class_changes", "vowel_changes", "word_cover", "dots", "test_path", "named", "assigned", "quoted", "followed"]
#: Most labelled findings of either kind that the forest is fitted on; findings with equal features count once.
MAX_LABELLED = 20_000
REDACTED = "[SECRET]"


def find_candidates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """One row per candidate: document id, word ``position``, ``place`` in that word (both from 1), ``value`` and ``FEATURES``.

    Null texts hold none. Each text is split once into words that are zipped with their
    neighbours, and each word once into its candidates and the text between them, so
    the work is in proportion to its length. Values of a list share the text before it.
    """
    where = F.col(path) if path and path in docs.columns else F.lit("")
    words = docs.where(F.col(text).rlike(CANDIDATE)).select(F.col(doc_id).alias("doc_id"), where.alias("path"), F.split(text, WHITE).alias("word"))
    shifted = words.select(
        "doc_id",
        "path",
        "word",
        F.concat(F.array(F.lit(""), F.lit("")), "word").alias("before2"),
        F.concat(F.array(F.lit("")), "word").alias("before"),
        F.slice("word", F.lit(2), F.size("word")).alias("after"),
        F.sequence(F.lit(1), F.size("word")).alias("position"),
    )
    near = F.filter(F.arrays_zip("position", "word", "before", "before2", "after"), lambda x: x["word"].rlike(CANDIDATE))
    found = shifted.select("doc_id", "path", F.inline(near)).where("word is not null")
    earlier = F.concat_ws(" ", last_part("before2"), last_part("before"), F.lit("")).alias("earlier")
    found = found.select("doc_id", "path", "position", "after", earlier, F.regexp_extract_all("word", F.lit(LISTED), F.lit(0)).alias("run"), F.split("word", LISTED, -1).alias("gap"))
    found = found.withColumn("previous", F.concat(F.array(F.lit("")), "run"))
    runs = F.filter(F.arrays_zip("run", "gap", "previous"), lambda x: x["run"].isNotNull())
    single = lambda x: F.transform(
        F.regexp_extract_all(x["run"], F.lit(CANDIDATE), F.lit(0)),
        lambda value: F.struct(value.alias("value"), last_part(x["gap"]).alias("gap"), last_part(x["previous"]).alias("previous")),
    )
    found = found.select("doc_id", "path", "position", "after", "earlier", F.posexplode(F.flatten(F.transform(runs, single))).alias("place", "found"))
    found = found.select("doc_id", "path", "position", "after", (F.col("place") + 1).alias("place"), "found.value", lead_of("earlier", "found.gap", "found.previous").alias("lead"))
    return found.select("doc_id", "position", "place", "value", *(column.cast("double").alias(name) for name, column in describe().items()))


def last_part(text: str | Column) -> Column:
    """The end of a text, as far as it can describe what follows."""
    return F.substring(text, -LEAD, LEAD)


def lead_of(earlier: str, gap: str, previous: str) -> Column:
    """The text that describes a candidate: from the last comma, semicolon, ``&`` or other candidate up to it.

    ``gap`` stands before it in its word, after the candidate ``previous`` if there is
    one; ``earlier`` holds the words before. A candidate that something is assigned to is
    a name, so it belongs to the text, and a list's name describes all of its values.
    """
    named = F.col(gap).rlike(r"[A-Za-z0-9_][\\\"'`\]]*[=:]")
    assigned = F.col(gap).rlike(r"^[\\\"'`\]]*[=:]")
    listed = F.regexp_replace(F.concat(earlier, gap), f"(?:{CANDIDATE}{BETWEEN})+$", "")
    cut = F.regexp_replace(listed, rf"(?s)^.*{CANDIDATE}(?![\\\"'`\]]*\s*[=:])", "")
    lead = F.when((F.col(previous) != "") & assigned, F.concat(previous, gap)).when(named | (F.col(previous) != ""), F.col(gap)).otherwise(cut)
    return F.regexp_extract(lead, "[^,;&]*$", 0)


def describe() -> dict[str, Column]:
    """The features of a candidate ``value`` between the text ``lead`` and the word ``after``."""
    value, size, lead = F.col("value"), F.length("value"), F.col("lead")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    return {
        "length": size,
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / size,
        "class_changes": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
        "vowel_changes": share("(?i)[aeiou][b-df-hj-np-tv-z]"),
        "word_cover": 1 - F.length(F.regexp_replace(F.lower(value), ORDINARY_WORDS, "")) / size,
        "dots": share(r"[./]"),
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("int"),
        "named": F.lower(lead).rlike(CREDENTIAL_WORDS).cast("int"),
        "assigned": lead.rlike(r"[=:][\s\\\"'`\[({]*$").cast("int"),
        "quoted": lead.rlike("[\"'`]$").cast("int"),
        "followed": F.coalesce(F.col("after").rlike("^[A-Za-z]"), F.lit(False)).cast("int"),
    }


def label_clear_cases(findings: DataFrame) -> DataFrame:
    """Label the findings that leave no doubt, for corpora that nobody has labelled by hand.

    A mixed run of letters and digits that is assigned to a credential's name gets 1;
    plain numbers, dotted names and runs of ordinary words without such a name get 0.
    Keys may hold dots and slashes too, but change between digits, small and capital letters more often than names.
    All others are left out; the forest judges them by what it learns from these.
    """
    mixed = F.col("digit_share").between(0.1, 0.9) & (F.col("length") >= 20) & (F.col("word_cover") < 0.3)
    secret = mixed & (F.col("named") == 1) & (F.col("assigned") == 1)
    harmless = (F.col("named") == 0) & ((F.col("digit_share") == 1) | ((F.col("dots") > 0) & (F.col("class_changes") < 0.2)) | (F.col("word_cover") >= 0.3))
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0)).where("label is not null")


def judge_findings(findings: DataFrame, labelled: DataFrame, *, trees: int = 30, depth: int = 6, max_labelled: int = MAX_LABELLED, seed: int = 7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_secret`` to findings, by a forest fitted on ``labelled`` ones.

    ``labelled`` holds ``FEATURES`` and ``label`` (1: a secret, 0: none). Of each label's
    distinct rows, at most ``max_labelled`` are used, those with the smallest hash, so
    that neither rare secrets nor copies are crowded out. If either label is missing
    there is nothing to learn from; then a finding is a secret if a credential's name
    stands before it and it is neither a plain number nor made of ordinary words.
    """
    distinct = labelled.select(F.col("label").cast("double").alias("label"), *FEATURES).distinct()
    smallest = lambda label: distinct.where(F.col("label") == label).orderBy(F.xxhash64(*FEATURES)).limit(max_labelled)
    sample = smallest(1.0).union(smallest(0.0)).checkpoint()
    if sample.agg(F.count_distinct("label")).first()[0] < 2:
        named = (F.col("named") == 1) & (F.col("digit_share") < 1) & (F.col("word_cover") < 0.3)
        return findings.withColumn("score", named.cast("double")).withColumn("is_secret", named)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted", numTrees=trees, maxDepth=depth, seed=seed)
    # The copy leaves out the training summary, which would draw the session into the tasks.
    fitted = forest.fit(vectors.transform(sample)).copy()
    judged = fitted.transform(vectors.transform(findings))
    judged = judged.withColumn("score", vector_to_array("_probability")[1])
    return judged.withColumn("is_secret", F.col("score") >= 0.5).drop("_features", "_raw", "_probability", "_predicted")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of the documents with their verdicts; without ``labelled`` findings, the clear cases serve."""
    findings = find_candidates(docs).checkpoint()
    return judge_findings(findings, label_clear_cases(findings) if labelled is None else labelled)


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Replace every secret in the texts by ``[SECRET]``; all documents stay."""
    secrets = find_secrets(docs, labelled).where("is_secret")
    values = secrets.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(F.aggregate(longest_first, F.col("text"), lambda text, value: F.replace(text, value, F.lit(REDACTED))))
    return docs.join(values, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumn("text", text).select(docs.columns)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the stored corpus for secrets; values are reported as digests, so the report leaks none."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "position", "place", F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"), "score", "is_secret")
