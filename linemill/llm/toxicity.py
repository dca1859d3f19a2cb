"""Toxicity scores: boosted trees over a few dense features, with isotonic calibration.

Labelled documents are split three ways. From the first part comes the lexicon: beginnings of
words that are many times as frequent in toxic documents, which also finds inflected insults in
languages without a word list. Trees are grown on the second part and calibrated on the third,
so no step sees the labels that an earlier one has fitted.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.storage import read_table, stored

#: At most about so many labelled documents of a class are used for the lexicon, and for the trees.
SAMPLE_TOXIC, SAMPLE_CLEAN = 5_000, 20_000
#: Terms of the lexicon are at least so much more frequent in toxic documents, and at most so many.
LEAST_LIFT, MOST_TERMS = 20.0, 1_000
#: Beginnings of words that count as terms, by length.
TERM_LENGTHS = (4, 5, 6)
#: Insults that are known without labels.
INSULTS = (
    "clown disgusting dumb fool freak idiot imbecile loser moron pathetic scum stupid trash vermin worthless "
    "abschaum dummkopf trottel versager widerlich crétin débile imbécile ordure estúpido idiota inútil basura"
).split()
SECOND_PERSON = "you your yours yourself du dich dir dein ihr euch tu te toi ton vous votre tú ti usted ustedes".split()
#: Look-alikes that hide a word from a plain search.
DISGUISED, PLAIN = "013457$@", "oieastsa"
THRESHOLD = 0.7

FEATURES = ("terms", "term_share", "insults", "insult_share", "aimed_share", "capitals", "marks", "disguised", "length")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(F.lower(text), DISGUISED, PLAIN), F.lit(r"\p{L}+"), F.lit(0))


def _part(labels: DataFrame, toxic_bound: int, clean_bound: int) -> DataFrame:
    """A sample that depends on doc_id only, within the bounds but for chance."""
    n = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = lambda kind, bound: F.lit(min(1.0, bound / max(1, n.get(kind, 0))))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return labels.where(draw < F.when(F.col("toxic") == 1, share(1, toxic_bound)).otherwise(share(0, clean_bound)))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Beginnings of words that set toxic documents (doc_id, text, toxic) apart."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    long = F.filter(F.array_distinct(_words("text")), lambda w: F.length(w) >= min(TERM_LENGTHS))
    starts = F.array_distinct(F.flatten(F.transform(long, lambda w: F.array(*(F.substring(w, 1, n) for n in TERM_LENGTHS)))))
    found = labelled.select("toxic", F.explode(starts).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    lift = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    frequent = F.col("toxic") >= max(5, 0.004 * toxic)
    rows = found.where(frequent & (lift >= LEAST_LIFT)).orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).collect()
    return [r["term"] for r in rows]


def with_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES`` for ``text``; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    terms = lexicon or ["-"]

    def is_term(word: Column) -> Column:
        hit = F.lit(False)
        for n in TERM_LENGTHS:
            own = [t for t in terms if len(t) == n]
            hit = hit | F.substring(word, 1, n).isin(own) if own else hit
        return hit

    def aimed(words: Column) -> Column:
        near = lambda i: F.slice(words, F.greatest(i - 2, F.lit(1)), 7)
        second = F.array(*map(F.lit, SECOND_PERSON))
        return F.size(F.filter(words, lambda w, i: (is_term(w) | w.isin(INSULTS)) & F.arrays_overlap(near(i), second)))

    counts = F.transform(
        F.array(_words(text)),
        lambda w: F.struct(
            F.size(w).alias("n"), F.size(F.filter(w, is_term)).alias("terms"),
            F.size(F.filter(w, lambda x: x.isin(INSULTS))).alias("insults"), aimed(w).alias("aimed"),
        ),
    )[0]
    n, chars = F.greatest(F.col("_counts.n"), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return docs.withColumn("_counts", counts).withColumns({
        "terms": F.col("_counts.terms").cast("double"),
        "term_share": F.col("_counts.terms") / n,
        "insults": F.col("_counts.insults").cast("double"),
        "insult_share": F.col("_counts.insults") / n,
        "aimed_share": F.col("_counts.aimed") / n,
        "capitals": count(r"\p{Lu}") / chars,
        "marks": count(r"[!?]") / chars,
        "disguised": count(r"\p{L}[013457$@*]+\p{L}") / n,
        "length": F.log1p(F.col("_counts.n")),
    }).drop("_counts")


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """Score every document (doc_id, text) between 0 and 1.

    ``labels`` has doc_id and toxic (0 or 1; others are ignored). ``learn`` is a condition on doc_id:
    where it is false, labels are not looked at. Without labels of both kinds every score is the share
    of toxic ones, or 0. Null and empty texts get the score of a text without words. Repeated rows
    are scored alike; an empty table gives an empty result.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (F.lit(True) if learn is None else learn))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    third = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3))
    known = stored(known.withColumn("part", third), "labels")
    texts = docs.select("doc_id", "text")
    first = _part(known.where("part = 0"), SAMPLE_TOXIC, SAMPLE_CLEAN)
    # samples are bounded by their sizes above, so they are sent to the texts and not the other way
    lexicon = learn_lexicon(texts.join(F.broadcast(first), "doc_id"))
    rest = _part(known.where("part > 0"), 2 * SAMPLE_TOXIC, 2 * SAMPLE_CLEAN)
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = vector.transform(with_features(texts.join(F.broadcast(rest), "doc_id"), lexicon))
    examples = stored(examples.select("part", F.col("toxic").cast("double").alias("label"), *FEATURES), "examples")
    kinds = {(r["part"], r["label"]): r["count"] for r in examples.groupBy("part", "label").count().collect()}
    scored = docs.select("doc_id", "text")
    if len(kinds) < 4:
        total = sum(kinds.values())
        share = sum(n for (_, label), n in kinds.items() if label == 1.0) / total if total else 0.0
        return scored.select("doc_id", F.lit(share).alias("score"))
    examples = vector.transform(examples)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=5).fit(examples.where("part = 1"))
    margin = lambda df: trees.transform(df).withColumn("margin", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="margin").fit(margin(examples.where("part = 2")).select("margin", "label"))
    scored = margin(vector.transform(with_features(scored, lexicon))).select("doc_id", "margin")
    score = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return steps.transform(scored).select("doc_id", score.alias("score"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
