"""Find secrets such as keys and tokens in documents.

Every long run of letters, digits and key characters is a candidate, most of them
false positives: long words, card numbers, file names. A random forest removes
them. It looks at a candidate's length, at the changes between kinds of characters,
at how much of it consists of common words, at the document's path, and at the
neighbouring words, and it is trained on findings that were labelled before. Where nobody has labelled any,
``label_by_signs`` labels those that several independent signs agree on.
Everything runs as column functions and Spark ML stages.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.batches import read_documents
from sitepulse.session import new_run_dir

CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
COMMON_WORDS = 300  # the dictionary's size
TRAINING_ROWS = 10_000  # labelled findings of each kind that the forest learns from, about
NUMBERS = ("length", "digits", "kind_changes", "case_changes", "vowels", "common")
NAMES = ("path", "word_before", "second_before", "word_after")
# Words in the names that credentials are assigned to, in any case.
CREDENTIAL_NAME = "(?i)token|secret|passw|pwd|credential|auth|api.?key|access.?key|private.?key"
# How keys of common services and signed web tokens begin.
KEY_FORMAT = "^(AKIA|ASIA|ghp_|gho_|sk_live_|sk-|xox[abp]-|glpat-|AIza|eyJ)"


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, at, value`` and neighbouring words for each candidate.

    ``at`` counts the document's words from 0. The path is the document's
    ``source``. Texts that are null or empty have no candidates; repeated documents
    repeat their candidates.
    """
    words = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("path"),
                        F.split("text", r"\s+").alias("words"))

    def word(at: Column) -> Column:
        return F.coalesce(F.get("words", at), F.lit(""))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda at: word(at).rlike(CANDIDATE))
    found = F.transform(places, lambda at: F.struct(
        at.alias("at"), F.regexp_extract_all(word(at), F.lit(CANDIDATE), F.lit(0)).alias("values"),
        word(at - 1).alias("word_before"), word(at - 2).alias("second_before"), word(at + 1).alias("word_after")))
    return (words.where(F.col("words").isNotNull()).select("doc_id", "path", F.explode(found).alias("found"))
            .select("doc_id", "path", "found.*").withColumn("value", F.explode("values")).drop("values"))


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> list[str]:
    """The most frequent words of 3 to 8 letters, counted over all documents."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word"))
    top = (words.where(F.length("word").between(3, 8)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(count))
    return [row["word"] for row in top.collect()]


def with_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    value, length = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    in_order = sorted(map(re.escape, dictionary), key=lambda word: (-len(word), word))
    rest = F.regexp_replace(F.lower(value), "|".join(in_order), "") if in_order else value
    return candidates.withColumns({
        "length": length.cast("double"),
        "digits": share("[0-9]"),
        "kind_changes": share("(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "vowels": share("[aeiouAEIOU]"),
        "common": 1 - F.length(rest) / length,
        **{name: F.lower(F.regexp_replace(name, r"[^\p{L}=:]+", "")) for name in NAMES if name != "path"},
    })


def label_by_signs(candidates: DataFrame) -> DataFrame:
    """Candidates with features and a boolean ``is_secret``, null where the signs disagree.

    The signs are a name that credentials go by, with an assignment before the value; the
    format of a known kind of key; and a value of mixed letters and digits without common
    words. Two signs make a secret, none makes a false positive.
    """
    name = F.concat_ws(" ", "second_before", "word_before")
    assigned = name.rlike(CREDENTIAL_NAME) & name.rlike("[=:]")
    mixed = F.col("digits").between(0.05, 0.95) & (F.col("kind_changes") > 0.1) & (F.col("common") < 0.3)
    signs = sum(sign.cast("int") for sign in (assigned, F.col("value").rlike(KEY_FORMAT), mixed))
    return candidates.withColumn("is_secret", F.when(signs >= 2, True).when(signs == 0, False))


def train_filter(labelled: DataFrame, folder: str, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn from candidates with features and a boolean ``is_secret``; the model is stored in ``folder``.

    About ``rows`` findings of each kind are drawn by a hash of their value and place.
    Returns None unless both kinds are there.
    """
    known = labelled.where(F.col("is_secret").isNotNull())
    sizes = {row["is_secret"]: row["count"] for row in known.groupBy("is_secret").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("is_secret"), min(1.0, rows / sizes[True])).otherwise(min(1.0, rows / sizes[False]))
    drawn = known.where(F.pmod(F.xxhash64("value", "doc_id", "at"), F.lit(1 << 20)) / (1 << 20) < share)
    stages = [FeatureHasher(inputCols=list(NAMES), outputCol="names", numFeatures=64),
              VectorAssembler(inputCols=[*NUMBERS, "names"], outputCol="features"),
              RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=6, seed=7)]
    Pipeline(stages=stages).fit(drawn.withColumn("label", F.col("is_secret").cast("double"))).save(folder)
    # A fitted forest refers to the session through its training summary and can't always
    # be sent to tasks; one that is read again has no summary.
    return PipelineModel.load(folder)


def keep_secrets(candidates: DataFrame, model: PipelineModel | None, least_score: float) -> DataFrame:
    """``doc_id, at, value_sha256, length, score`` of candidates with features that the model believes."""
    if model is None:
        scored = candidates.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = (model.transform(candidates).withColumn("score", vector_to_array("probability")[1])
                  .where(F.col("score") >= least_score))
    return scored.select("doc_id", "at", F.sha2(F.col("value").cast("binary"), 256).alias("value_sha256"),
                         F.col("length").cast("int").alias("length"), "score")


def store_candidates(docs: DataFrame, dictionary: list[str], folder: str) -> DataFrame:
    """The candidates of ``docs`` with features, found once and read from ``folder`` from then on."""
    with_features(find_candidates(docs), dictionary).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def find_secrets(docs: DataFrame, labelled: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``doc_id, at, value_sha256, length, score`` for each secret; the secret itself isn't repeated.

    ``labelled`` has the columns of ``find_candidates`` and a boolean ``is_secret``.
    Unless it holds both true and false findings, every candidate is reported with a
    null score.
    """
    folder, dictionary = new_run_dir(docs.sparkSession, "secret_scan"), common_words(docs)
    model = train_filter(with_features(labelled, dictionary), f"{folder}/model")
    return keep_secrets(store_candidates(docs, dictionary, f"{folder}/candidates"), model, least_score)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets in all documents, with a forest trained on findings that are labelled by signs."""
    docs, folder = read_documents(spark, tables_dir), new_run_dir(spark, "secret_scan")
    candidates = store_candidates(docs, common_words(docs), f"{folder}/candidates")
    model = train_filter(label_by_signs(candidates), f"{folder}/model")
    return keep_secrets(candidates, model, 0.5)
