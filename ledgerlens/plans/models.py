"""Jobs that train, score and evaluate forgery detectors.

Rule-based evaluation uses vendor statistics from the train split of the
receipts; model jobs fit MLlib estimators and save them under a fresh folder
below the session's checkpoint root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..functions.text import total_value
from ..operators import detector as det
from ..operators import evaluation as ev
from ..operators import features as feat
from ..operators import forests, logistic, rules, stats, tfidf
from ..operators import training as tr
from ..operators.profiling import top_k
from ..session import checkpointed, scratch_path, spread
from ..sources import records, sinks
from . import datasets as dsp
from .receipts import resolve_fields

AUX = "cord_"


# ---------------------------------------------------------------------------
# Shared row sets
# ---------------------------------------------------------------------------

def _receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "receipts")


def _norm_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.normalize_records(_receipts(spark, tables_dir))


def _train_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _norm_all(spark, tables_dir).where(F.col("split") == "train")
    return stats.vendor_total_stats(train.withColumn("total_num", total_value(F.col("total"))))


def _latest_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current versions, normalised, with ``label_value`` (null when unlabelled)."""
    latest = records.latest_receipt_versions(_receipts(spark, tables_dir)).withColumn(
        "label_value", F.coalesce(F.col("is_forged"), F.col("label.is_forged")))
    return records.normalize_records(latest, keep=("label_value",))


def _labelled_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest_norm(spark, tables_dir).where(
        (F.col("split") == "test") & ~F.col("id").startswith(AUX) & F.col("label_value").isNotNull())


def _rule_scored(rows: DataFrame, vstats: DataFrame) -> DataFrame:
    """Rows with rule_prob and rule verdict; the verdict flag is ``predicted``."""
    base = rows.withColumnRenamed("is_forged", "norm_is_forged").withColumn("total_num", total_value(F.col("total")))
    joined = stats.join_vendor_stats(base, vstats)
    out = rules.rule_verdicts(rules.rule_probability(joined))
    return out.withColumnRenamed("is_forged", "predicted").withColumnRenamed("norm_is_forged", "is_forged")


def _rules_only(rows: DataFrame, vstats: DataFrame) -> DataFrame:
    scored = _rule_scored(rows, vstats)
    return scored.withColumn("forged_prob", det.MODEL_BLEND * det.UNKNOWN_MODEL_PROB + det.RULE_BLEND * F.col("rule_prob"))


# ---------------------------------------------------------------------------
# Rule-based evaluation
# ---------------------------------------------------------------------------

def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _rule_scored(_labelled_test(spark, tables_dir), _train_stats(spark, tables_dir))
    return ev.classification_metrics(scored.withColumn("label", F.col("label_value")))


def per_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _rule_scored(_labelled_test(spark, tables_dir), _train_stats(spark, tables_dir))
    return ev.per_class_report(scored.withColumn("label", F.col("label_value")))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _rule_scored(_labelled_test(spark, tables_dir), _train_stats(spark, tables_dir))
    return ev.roc_auc(scored.select(F.col("label_value").alias("label"), F.col("rule_prob").alias("score")))


def tune_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = _norm_all(spark, tables_dir).where(F.col("split") == "train")
    scored = _rules_only(train, _train_stats(spark, tables_dir))
    return ev.tune_threshold(scored.select(F.col("is_forged").alias("label"), F.col("forged_prob").alias("score")))


def rules_only_scores(spark: SparkSession, tables_dir: str, threshold: float | None = None) -> DataFrame:
    scored = _rules_only(_norm_all(spark, tables_dir), _train_stats(spark, tables_dir))
    if threshold is None:
        chosen = ev.chosen_threshold(tune_threshold(spark, tables_dir))
        scored = scored.crossJoin(F.broadcast(chosen))
        t = F.col("tuned_threshold")
    else:
        t = F.lit(threshold)
    return scored.select("id", "forged_prob", (F.col("forged_prob") >= t).cast("int").alias("is_forged"))


def worst_errors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    scored = _rules_only(_labelled_test(spark, tables_dir), _train_stats(spark, tables_dir))
    chosen = ev.chosen_threshold(tune_threshold(spark, tables_dir))
    flagged = scored.crossJoin(F.broadcast(chosen)).withColumn(
        "pred", (F.col("forged_prob") >= F.col("tuned_threshold")).cast("int")).select(
        "id", "forged_prob", F.col("label_value").alias("label"), "pred")
    fn = flagged.where((F.col("label") == 1) & (F.col("pred") == 0)).withColumn("kind", F.lit("false_negative"))
    fp = flagged.where((F.col("label") == 0) & (F.col("pred") == 1)).withColumn("kind", F.lit("false_positive"))
    return top_k(fn, [F.asc("forged_prob"), F.asc("id")], k).unionByName(
        top_k(fp, [F.desc("forged_prob"), F.asc("id")], k)).select("kind", "rank", "id", "forged_prob", "label")


def _truth_and_returned(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = records.latest_receipt_versions(_receipts(spark, tables_dir))
    truth = {f: F.when(F.col(f).isNotNull() & (F.col(f) != ""), F.col(f)).otherwise(
        records.field_value(F.col("fields"), f)) for f in ("vendor", "date", "total")}
    with_truth = latest.withColumns({f"truth_{f}": c for f, c in truth.items()})
    norm = records.normalize_records(with_truth, keep=tuple(f"truth_{f}" for f in truth))
    resolved = resolve_fields(norm)
    return resolved.withColumns({f"pred_{f}": F.col(f) for f in ("vendor", "date", "total")})


def extraction_exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _truth_and_returned(spark, tables_dir).where(F.col("split") == "test")
    return ev.exact_match_rates(rows)


def false_alarm_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """False-positive rate of the rules over all auxiliary receipts, and per reason behind the alarms.

    The row without a reason is the rate over all; a receipt with several
    reasons counts under each.  Reasons that only state a measured value are left out.
    """
    aux = _latest_norm(spark, tables_dir).where(F.col("id").startswith(AUX))
    judged = rules.rule_verdicts(stats.join_vendor_stats(aux.withColumn("total_num", total_value(F.col("total"))),
                                                         _train_stats(spark, tables_dir))).select("is_forged", "reasons")
    whole = judged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_forged") == 1).alias("flagged"))
    reasons = (judged.where("is_forged = 1").select(F.explode(F.array_distinct("reasons")).alias("reason"))
               .where(~F.contains("reason", F.lit("="))).groupBy("reason").agg(F.count(F.lit(1)).alias("flagged")))
    rows = whole.select(F.lit(None).cast("string").alias("reason"), "n", "flagged").unionByName(
        reasons.crossJoin(F.broadcast(whole.select("n"))).select("reason", "n", "flagged"))
    return rows.withColumn("fp_rate", F.when(F.col("n") > 0, F.col("flagged") / F.col("n")))


def false_positive_rate(spark: SparkSession, tables_dir: str, first: int = 500) -> DataFrame:
    aux = _latest_norm(spark, tables_dir).where(F.col("id").startswith(AUX)).orderBy("id").limit(first)
    scored = _rule_scored(aux, _train_stats(spark, tables_dir))
    return scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == 1).alias("flagged")).select(
        "n", "flagged", F.when(F.col("n") > 0, F.col("flagged") / F.col("n")).alias("fp_rate"),
    ).withColumn("warning", F.coalesce(F.col("fp_rate") > 0.15, F.lit(False)))


def join_predictions_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = _rule_scored(_latest_norm(spark, tables_dir), _train_stats(spark, tables_dir)).select("id", "predicted")
    r = _receipts(spark, tables_dir).withColumn("lv", F.coalesce(F.col("is_forged"), F.col("label.is_forged")))
    labels = r.where(F.col("lv").isNotNull()).groupBy("id").agg(F.max_by("lv", "received_at").alias("label"))
    return preds.join(labels, "id").select("id", "predicted", F.col("label").cast("int").alias("label"))


# ---------------------------------------------------------------------------
# Training tables
# ---------------------------------------------------------------------------

def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.class_weights(_norm_all(spark, tables_dir).where(F.col("split") == "train"))


def augment_training(spark: SparkSession, tables_dir: str, limit: int = 3000) -> DataFrame:
    return tr.augment_training(_norm_all(spark, tables_dir), limit)


def cap_auxiliary(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return tr.cap_auxiliary(augment_training(spark, tables_dir), seed)


def inject_forgeries(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return tr.inject_forgeries(_norm_all(spark, tables_dir), seed).select(
        "id", "source_id", "text", "vendor", "date", "total", "is_forged", "fraud_type", "split")


def tfidf_vectors(spark: SparkSession, tables_dir: str, max_terms: int = 4000) -> DataFrame:
    docs = _latest_norm(spark, tables_dir).where(F.col("split") == "train").select("id", "text")
    vocab = tfidf.fit_vocabulary(tfidf.term_counts(docs), docs, max_terms=max_terms)
    found = docs.select("id", tfidf.term_weights(F.col("text"), vocab).alias("found"))
    return found.select("id", F.inline(F.arrays_zip("found.terms", "found.tf", "found.idf", "found.weights"))).toDF(
        "id", "term", "tf", "idf", "weight")


def save_vocabulary(spark: SparkSession, tables_dir: str, path: str, max_terms: int = 4000) -> None:
    """Fit the training vocabulary and save term number, document frequency and idf."""
    docs = _latest_norm(spark, tables_dir).where(F.col("split") == "train").select("id", "text")
    vocab = tfidf.fit_vocabulary(tfidf.term_counts(docs, "id"), docs, "id", max_terms)
    vocab.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------------------
# Detector
# ---------------------------------------------------------------------------

def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cap_auxiliary(spark, tables_dir)


def train_forgery_detector(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                           settings: det.DetectorSettings | None = None) -> DataFrame:
    model_dir = model_dir or scratch_path(spark, "detector")
    return det.train_detector(spark, training_rows(spark, tables_dir), model_dir, settings)


def _trained(spark: SparkSession, tables_dir: str, settings: det.DetectorSettings | None = None) -> det.Detector:
    model_dir = scratch_path(spark, "detector")
    det.train_detector(spark, training_rows(spark, tables_dir), model_dir, settings)
    return det.load_detector(spark, model_dir)


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with a number that stays the same wherever they are used."""
    return spread(checkpointed(rows.withColumn("__row", F.monotonically_increasing_id())))


def score_batches(detector: det.Detector, parsed_ok: DataFrame) -> DataFrame:
    """Predictions for parsed JSON records with supplied or line-extracted fields."""
    resolved = _numbered(resolve_fields(records.normalize_records(parsed_ok)))
    scored = det.score(detector, resolved, "__row")
    return scored.select("id", "vendor", "date", "total", "is_forged", "forged_prob")


def score_receipt_batches(spark: SparkSession, tables_dir: str, settings: det.DetectorSettings | None = None,
                          model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score incoming JSON Lines receipts and write ``predictions`` and ``quarantine`` below ``out_dir``.

    The detector saved in ``model_dir`` scores them; without one, a detector is
    trained first.  ``quarantine`` names the file and line of each malformed
    line.  A rerun replaces both outputs.  Returns the predictions as written.
    """
    detector = det.load_detector(spark, model_dir) if model_dir else _trained(spark, tables_dir, settings)
    out_dir = out_dir or scratch_path(spark, "scored-receipts")
    parsed = records.parse_receipt_json(tables.load(spark, tables_dir, "receipt_json"))
    sinks.write_json_lines(parsed.where(F.col("status") == "malformed").select("file", "line_no"), f"{out_dir}/quarantine")
    ok = parsed.where(F.col("status") == "ok").drop("status", "file", "line_no", "fraud_type")
    predictions = score_batches(detector, ok.withColumn("split", F.lit(None).cast("string")))
    sinks.write_predictions(predictions, f"{out_dir}/predictions", with_probability=True)
    return spark.read.schema(predictions.schema).json(f"{out_dir}/predictions")


def evaluate_forgery_detector(spark: SparkSession, tables_dir: str,
                              settings: det.DetectorSettings | None = None) -> DataFrame:
    detector = _trained(spark, tables_dir, settings)
    test = _numbered(resolve_fields(_labelled_test(spark, tables_dir)))
    scored = det.score(detector, test.withColumnRenamed("is_forged", "norm_is_forged"), "__row")
    metrics = ev.classification_metrics(scored.select(F.col("label_value").alias("label"),
                                                      F.col("is_forged").alias("predicted")))
    match = ev.exact_match_rates(_truth_and_returned(spark, tables_dir).where(F.col("split") == "test"))
    accs = match.agg(*[F.max(F.when(F.col("field") == f, F.col("rate"))).alias(f"{f}_acc")
                       for f in ("vendor", "date", "total")])
    aux = resolve_fields(_latest_norm(spark, tables_dir).where(F.col("id").startswith(AUX)).orderBy("id").limit(500))
    aux_scored = det.score(detector, _numbered(aux).withColumnRenamed("is_forged", "norm_is_forged"), "__row")
    fpr = aux_scored.agg(F.avg(F.col("is_forged").cast("double")).alias("fp_rate"))
    row = metrics.crossJoin(accs).crossJoin(fpr)
    rates = F.array_compact(F.array("vendor_acc", "date_acc", "total_acc"))
    warnings = F.array_compact(F.array(
        F.when((F.col("fn") > 0) & (F.col("recall") < 0.5), F.lit("low_recall")),
        F.when(F.col("fp") > F.col("fn"), F.lit("more_false_positives")),
        F.when(F.col("tp") == 0, F.lit("no_true_positives")),
        F.when(F.col("fp_rate") > 0.15, F.lit("high_false_positive_rate")),
    ))
    return row.select(
        "n", "n_forged", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1",
        "vendor_acc", "date_acc", "total_acc",
        F.when(F.size(rates) > 0, F.aggregate(rates, F.lit(0.0), lambda a, x: a + x) / F.size(rates)).alias(
            "extraction_acc"),
        "fp_rate", ev.grade(F.col("f1")).alias("grade"), warnings.alias("warnings"),
    )


def _primary_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest_norm(spark, tables_dir).where(~F.col("id").startswith(AUX))


def _fit_split_model(spark: SparkSession, tables_dir: str, kind: str, settings: det.DetectorSettings) -> DataFrame:
    rows = checkpointed(_primary_latest(spark, tables_dir).withColumn("__row", F.monotonically_increasing_id()))
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "validation")
    vocab = tfidf.fit_vocabulary(tfidf.term_counts(train.select("__row", "text"), "__row"), train, "__row",
                                 settings.max_terms).cache()
    n_terms = vocab.count()
    model_dir = os.path.join(scratch_path(spark, f"{kind}-model"), "model")
    table = checkpointed(tr.with_class_weights(det.feature_lists(train, vocab, "__row")).select(
        det.row_key(), "numbers", "term_nos", "term_weights", "is_forged", "weight"))
    model = (det.fit_boosted_trees(table, n_terms, settings) if kind == "boosted"
             else logistic.fit(table, n_terms, settings.logistic_iterations))
    model.save(spark, model_dir)
    probs = model.transform(det.feature_lists(valid, vocab, "__row"), "__row")
    return valid.select("__row", "id").join(probs, "__row").select("id", F.col("model_prob").alias("forged_prob"))


def train_boosted_trees(spark: SparkSession, tables_dir: str, settings: det.DetectorSettings | None = None) -> DataFrame:
    return _fit_split_model(spark, tables_dir, "boosted", settings or det.DetectorSettings())


def train_logistic(spark: SparkSession, tables_dir: str, settings: det.DetectorSettings | None = None) -> DataFrame:
    return _fit_split_model(spark, tables_dir, "logistic", settings or det.DetectorSettings())


# ---------------------------------------------------------------------------
# Baseline models on the labelled forgery dataset
# ---------------------------------------------------------------------------

def _lexical(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = dsp.lexical_features(spark, tables_dir).where(F.col("is_forged").isNotNull())
    lex = VectorAssembler(inputCols=list(feat.LEXICAL_FEATURES), outputCol="features").transform(lex)
    return checkpointed(lex.withColumn("__row", F.monotonically_increasing_id()))


#: Trees fitted at once times training rows: so many rows may be on their way to the tasks that grow the trees.
ROWS_OF_TREES_AT_ONCE = 100_000_000


def _forest_parts(train: DataFrame, trees: int = 300, seed: int = 42):
    """A forest of ``trees`` trees as smaller forests, one after the other."""
    numbers = vector_to_array("features").alias("numbers")
    weighted = checkpointed(tr.with_class_weights(train).select(F.xxhash64("__row").alias("row_key"), numbers, "is_forged", "weight"))
    table, cuts = forests.training_table(spread(weighted))
    at_once = min(trees, max(1, ROWS_OF_TREES_AT_ONCE // max(table.count(), 1)))
    for start in range(0, trees, at_once):
        yield forests.fit(table, cuts, min(at_once, trees - start), seed + start)


def _forest_scores(lex: DataFrame, rows: DataFrame, trees: int) -> DataFrame:
    """``rows`` with ``forged_prob`` and ``prediction`` of a forest fitted on the train split of ``lex``."""
    votes, numbers = None, spread(checkpointed(rows.select("__row", vector_to_array("features").alias("numbers"))))
    for part in _forest_parts(lex.where(F.col("split") == "train"), trees):
        own = part.votes(numbers, "__row")
        votes = checkpointed(own if votes is None else votes.unionByName(own).groupBy("__row").agg(F.sum("votes").alias("votes")))
    p = F.col("votes") / trees
    return rows.join(votes, "__row").withColumns({"forged_prob": p, "prediction": (p >= 0.5).cast("int")})


def train_random_forest(spark: SparkSession, tables_dir: str, trees: int = 300) -> DataFrame:
    lex = _lexical(spark, tables_dir)
    return _forest_scores(lex, lex.where(F.col("split") == "val"), trees).select("id", "forged_prob", "prediction")


def feature_importances(spark: SparkSession, tables_dir: str, trees: int = 300) -> DataFrame:
    lex = _lexical(spark, tables_dir)
    total = sum(part.importances() * part.getNumTrees
                for part in _forest_parts(lex.where(F.col("split") == "train"), trees))
    df = spark.createDataFrame(list(zip(feat.LEXICAL_FEATURES, (total / (total.sum() or 1.0)).tolist())),
                               "feature string, importance double")
    return top_k(df, [F.desc("importance"), F.asc("feature")], len(feat.LEXICAL_FEATURES)).select(
        "feature", "importance", "rank")


def _baseline_tfidf(spark: SparkSession, tables_dir: str, max_terms: int = 3000):
    rows = checkpointed(dsp._with_text(dsp.union_splits(spark, tables_dir)).where(
        F.col("is_forged").isNotNull()).withColumn("__row", F.monotonically_increasing_id()))
    train = rows.where(F.col("split") == "train")
    vocab = tfidf.fit_vocabulary(tfidf.term_counts(train, "__row", accents=True), train, "__row", max_terms, min_df=2,
                                 fallback_min_df=None).cache()
    n_terms = vocab.count()
    found = rows.withColumn("found", tfidf.term_weights(F.col("text"), vocab, sublinear=False, accents=True))
    table = found.withColumns({"numbers": F.array().cast("array<double>"), "term_nos": F.col("found.term_nos"),
                               "term_weights": F.col("found.weights")}).drop("found")
    return table, vocab, n_terms


def _fit_logistic_tfidf(table: DataFrame, n_terms: int) -> logistic.Logistic:
    return logistic.fit(tr.with_class_weights(table.where(F.col("split") == "train")), n_terms, iterations=1000)


def top_coefficients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    table, vocab, n_terms = _baseline_tfidf(spark, tables_dir)
    coefs = list(enumerate(_fit_logistic_tfidf(table, n_terms).model[:-1].tolist()))
    cdf = spark.createDataFrame(coefs, "term_no int, coefficient double").join(vocab.select("term_no", "term"), "term_no")
    neg = top_k(cdf, [F.asc("coefficient"), F.asc("term")], k).withColumn("side", F.lit("negative"))
    pos = top_k(cdf, [F.desc("coefficient"), F.asc("term")], k).withColumn("side", F.lit("positive"))
    return neg.unionByName(pos).select("side", "rank", F.col("term").alias("feature"), "coefficient")


def _measure(scored: DataFrame, model: str, split: str) -> DataFrame:
    s = scored.select(F.col("is_forged").alias("label"), "prediction", "forged_prob")
    m = ev.classification_metrics(s.withColumn("predicted", F.col("prediction")))
    auc = ev.roc_auc(s.select("label", F.col("forged_prob").alias("score"))).select("auc")
    return m.crossJoin(auc).select(
        F.lit(model).alias("model"), F.lit(split).alias("split"), "n", "accuracy", "precision", "recall", "f1",
        F.col("auc").alias("roc_auc"))


def compare_baseline_models(spark: SparkSession, tables_dir: str, trees: int = 300) -> DataFrame:
    """Fit both baselines on train, rank by validation F1, score the best on test."""
    p = F.col("model_prob")
    table, _, n_terms = _baseline_tfidf(spark, tables_dir)
    others = table.where(F.col("split") != "train")
    by_terms = others.join(_fit_logistic_tfidf(table, n_terms).transform(others, "__row"), "__row").withColumns(
        {"forged_prob": p, "prediction": (p >= 0.5).cast("int")})
    lex = _lexical(spark, tables_dir)
    scored = {"logistic_tfidf": by_terms, "forest_lexical": _forest_scores(lex, lex.where(F.col("split") != "train"), trees)}

    def measured(model, split):
        return _measure(scored[model].where(F.col("split") == split), model, split)

    val = {name: measured(name, "val") for name in scored}
    f1s = {name: df.select("f1").first()["f1"] or 0.0 for name, df in val.items()}
    best = sorted(f1s, key=lambda name: (-f1s[name], name))[0]
    out = val["logistic_tfidf"].unionByName(val["forest_lexical"]).unionByName(measured(best, "test"))
    return out.withColumn("best", F.col("model") == best)
