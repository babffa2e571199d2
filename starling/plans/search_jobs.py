"""Review retrieval for a query word, and its evaluation.

Chain: city extract, long restaurant reviews of the first businesses,
tokens, lemmas, cleaned tokens, vocabulary, term counts, a topic model, word
vectors, topic vectors, per-query topic weights, two retrieval scores, and
their evaluation against category labels next to a Naive Bayes classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import classify, corpus, lda, metrics, prepare, topics
from starling.operators.snapshot import review_snapshot, with_texts_of
from starling.plans.common import snapshot_from_tables
from starling.sources.schemas import CITY_EXTRACT
from starling.sources.stored import fingerprint, stored_model
from starling.sources.tables import ensure_checkpoint_dir, new_run_dir, read_table, write_parquet

DEFAULT_QUERY = "entertainment"
NB_LABELS = ("beverage", "Pizza_Italian")
REVIEWS_PER_TASK = 20_000


def extract_from_tables(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    business = read_table(spark, tables_dir, "business")
    return prepare.city_extract(
        review_snapshot(with_texts_of(read_table(spark, tables_dir, "review"), business.where(F.col("city") == city))),
        business,
        read_table(spark, tables_dir, "reviewer"),
        city,
    )


def corpus_from_tables(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return corpus.retrieval_corpus(extract_from_tables(spark, tables_dir, city))


def clean_from_corpus(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    return corpus.clean_tokens(corpus.lemmatise(corpus.tokenise_reviews(reviews), lexicon))


@dataclass
class TopicFit:
    """Tables of a fitted topic model and of the corpus it was fitted on."""

    source: dict
    reviews: DataFrame
    clean: DataFrame
    vocab: DataFrame
    bow: DataFrame
    terms: DataFrame
    topic_terms: DataFrame
    review_topics: DataFrame


def fit_topics(spark: SparkSession, reviews: DataFrame, lexicon: DataFrame, stop_words: Sequence[str] = (),
               k: int = topics.N_TOPICS, passes: int = 20, seed: int = 0) -> TopicFit:
    """Token pipeline and topic model over ``reviews``.

    The tables are stored. The same reviews and settings find them again, and nothing is fitted.
    """
    source = {"reviews": fingerprint(reviews), "lexicon": fingerprint(lexicon)}

    def build(folder: str) -> None:
        def keep(rows: DataFrame, name: str) -> DataFrame:
            return spark.read.parquet(write_parquet(rows, f"{folder}/{name}"))

        corpus_rows = keep(reviews, "reviews")
        clean = keep(clean_from_corpus(corpus_rows, lexicon), "clean")
        vocab = keep(corpus.vocabulary(clean, lexicon, stop_words), "vocab")
        bow = keep(corpus.bag_of_words(clean, vocab), "bow")
        terms = keep(lda.number_terms(bow), "terms")
        # Spread over all cores however small the table is, since every pass computes much per row.
        tasks = max(spark.sparkContext.defaultParallelism, corpus_rows.count() // REVIEWS_PER_TASK)
        lists = keep(lda.term_lists(bow, terms).repartition(tasks, "review_id"), "lists")
        weights = lda.fit_lda(lists, terms.count(), k, passes, seed)
        keep(lda.weight_table(weights, terms), "topic_terms")
        keep(topics.review_topics(weights, lists, corpus_rows), "review_topics")

    settings = source | {"stop_words": sorted(stop_words), "topics": k, "passes": passes, "seed": seed}
    folder = stored_model(spark, "topics", settings, build)
    names = ("reviews", "clean", "vocab", "bow", "terms", "topic_terms", "review_topics")
    return TopicFit(source, *(spark.read.parquet(f"{folder}/{name}") for name in names))


def fit_vectors(spark: SparkSession, fit: TopicFit) -> DataFrame:
    """Word vectors learned from the fitted corpus, stored and found again like the topics."""
    settings = fit.source | {"size": 100, "window": 5, "min_count": 1, "seed": 1, "iterations": 1}
    folder = stored_model(spark, "word_vectors", settings, lambda path: write_parquet(topics.word_vectors(fit.clean), f"{path}/vectors"))
    return spark.read.parquet(f"{folder}/vectors")


def _fit_from_tables(spark: SparkSession, tables_dir: str, city: str = "Toronto", passes: int = 20) -> TopicFit:
    ensure_checkpoint_dir(spark)
    reviews = corpus_from_tables(spark, tables_dir, city)
    return fit_topics(spark, reviews, read_table(spark, tables_dir, "lexicon"), passes=passes)


# ---- single-step reports -----------------------------------------------------------------


def retrieval_corpus_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return corpus_from_tables(spark, tables_dir, city)


def review_tokens_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return corpus.tokenise_reviews(corpus_from_tables(spark, tables_dir, city))


def lemmatise_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    tokens = corpus.tokenise_reviews(corpus_from_tables(spark, tables_dir, city))
    return corpus.lemmatise(tokens, read_table(spark, tables_dir, "lexicon"))


def clean_tokens_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return clean_from_corpus(corpus_from_tables(spark, tables_dir, city), read_table(spark, tables_dir, "lexicon"))


def vocabulary_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", stop_words: Sequence[str] = ()) -> DataFrame:
    lexicon = read_table(spark, tables_dir, "lexicon")
    return corpus.vocabulary(clean_from_corpus(corpus_from_tables(spark, tables_dir, city), lexicon), lexicon, stop_words)


def bag_of_words_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    lexicon = read_table(spark, tables_dir, "lexicon")
    clean = clean_from_corpus(corpus_from_tables(spark, tables_dir, city), lexicon)
    return corpus.bag_of_words(clean, corpus.vocabulary(clean, lexicon))


def category_labels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.category_labels(read_table(spark, tables_dir, "business"))


def lda_topics_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    """Topic-term weights of the stored model."""
    return _fit_from_tables(spark, tables_dir, city).topic_terms


def review_topics_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return _fit_from_tables(spark, tables_dir, city).review_topics


def topic_top_words_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", n: int = 20) -> DataFrame:
    return topics.topic_top_words(_fit_from_tables(spark, tables_dir, city).topic_terms, n)


def word_embeddings_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    ensure_checkpoint_dir(spark)
    clean = clean_from_corpus(corpus_from_tables(spark, tables_dir, city), read_table(spark, tables_dir, "lexicon"))
    run_dir = new_run_dir(spark, "word_embeddings")
    return spark.read.parquet(write_parquet(topics.word_vectors(clean.checkpoint()), f"{run_dir}/word_vectors"))


def _vectors_and_topics(spark: SparkSession, tables_dir: str, city: str):
    fit = _fit_from_tables(spark, tables_dir, city)
    vectors = fit_vectors(spark, fit)
    topic_vectors = topics.topic_embeddings(fit.topic_terms, vectors).checkpoint()
    return fit, vectors, topic_vectors


def topic_embeddings_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return _vectors_and_topics(spark, tables_dir, city)[2]


def query_topics_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY) -> DataFrame:
    _, vectors, topic_vectors = _vectors_and_topics(spark, tables_dir, city)
    weights = topics.query_topics(topic_vectors, topics.query_vector(vectors, query))
    return weights.select("topic", "similarity", "weight", "kept")


def semantic_retrieval_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY) -> DataFrame:
    fit, vectors, topic_vectors = _vectors_and_topics(spark, tables_dir, city)
    weights = topics.query_topics(topic_vectors, topics.query_vector(vectors, query))
    return topics.score_reviews(weights, fit.review_topics).select("review_id", "raw", "score")


def _topic_weights(fit: TopicFit, query: str) -> DataFrame:
    return topics.keep_top_topics(topics.topic_word_weights(fit.topic_terms, query), "value")


def topic_retrieval_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY) -> DataFrame:
    fit = _fit_from_tables(spark, tables_dir, city)
    return topics.score_reviews(_topic_weights(fit, query), fit.review_topics).select("review_id", "raw", "score")


def multi_query_retrieval_report(spark: SparkSession, tables_dir: str, city: str = "Toronto",
                                 words: Sequence[str] | None = None) -> DataFrame:
    """Semantic scores for many query words over one scan of the review topics.

    Words without a vector are named in a warning and have no rows.
    """
    fit, vectors, topic_vectors = _vectors_and_topics(spark, tables_dir, city)
    if words is None:
        label_words = [w for needles in corpus.CATEGORY_LABELS.values() for w in needles]
        with_vector = vectors.join(fit.vocab.select("term"), "term", "left_semi")
        words = [*topics.known_words(with_vector, label_words), DEFAULT_QUERY]
    weights = topics.query_topics(topic_vectors, topics.query_vectors(vectors, words))
    return topics.score_reviews(weights, fit.review_topics)


def _labelled(reviews: DataFrame, labels: DataFrame, names: Sequence[str]) -> DataFrame:
    """(review_id, label, y) for each review and each label name."""
    pairs = F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("y")) for n in names])
    return reviews.select("review_id", "business_id").join(labels, "business_id").select(
        "review_id", F.explode(pairs).alias("l")
    ).select("review_id", "l.label", "l.y")


def nb_scores_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", labels: Sequence[str] = NB_LABELS) -> DataFrame:
    ensure_checkpoint_dir(spark)
    lexicon = read_table(spark, tables_dir, "lexicon")
    reviews = corpus_from_tables(spark, tables_dir, city).checkpoint()
    clean = clean_from_corpus(reviews, lexicon)
    vocab = corpus.vocabulary(clean, lexicon)
    presence = corpus.bag_of_words(clean, vocab).select("review_id", "term")
    labelled = _labelled(reviews, corpus.category_labels(read_table(spark, tables_dir, "business")), labels)
    return classify.bernoulli_nb_scores(presence, labelled, vocab)


def nb_report(scores: DataFrame) -> DataFrame:
    """Training-set accuracy, average precision and log loss per label."""
    ranked = metrics.ranking_metrics(scores, "probability", "y", ["label"])
    accuracy = scores.groupBy("label").agg(
        F.avg(((F.col("probability") > 0.5).cast("int") == F.col("y")).cast("double")).alias("accuracy")
    )
    return ranked.join(accuracy, "label").select("label", "rows", "positives", "accuracy", "average_precision", "log_loss")


def nb_report_report(spark: SparkSession, tables_dir: str, city: str = "Toronto") -> DataFrame:
    return nb_report(nb_scores_report(spark, tables_dir, city))


def nb_held_out(spark: SparkSession, tables_dir: str, city: str = "Toronto", labels: Sequence[str] = NB_LABELS) -> DataFrame:
    """Whole job: label every review outside the retrieval corpus with the classifier trained on the corpus.

    Writes the classifier, the scores, which are returned, and their accuracy, average
    precision and log loss over the reviews of known businesses.
    """
    ensure_checkpoint_dir(spark)
    run_dir = new_run_dir(spark, "nb_held_out")

    def keep(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_parquet(rows, f"{run_dir}/{name}"))

    lexicon = read_table(spark, tables_dir, "lexicon")
    truth = corpus.category_labels(read_table(spark, tables_dir, "business"))
    reviews = keep(corpus_from_tables(spark, tables_dir, city).select("review_id", "business_id", "text"), "corpus")
    clean = keep(clean_from_corpus(reviews, lexicon), "clean")
    vocab = keep(corpus.vocabulary(clean, lexicon), "vocabulary")
    terms, classes = classify.train_bernoulli_nb(
        corpus.bag_of_words(clean, vocab).select("review_id", "term"), _labelled(reviews, truth, labels), vocab
    )
    terms, classes = keep(terms, "classifier_terms"), keep(classes, "classifier_classes")

    others = snapshot_from_tables(spark, tables_dir).where("text is not null").select("review_id", "business_id", "text")
    others = keep(others.join(reviews.select("review_id"), "review_id", "left_anti"), "other_reviews")
    presence = corpus.distinct_terms(others, lexicon)
    pairs = F.array(*[F.struct(F.lit(name).alias("label"), F.col(name).alias("y")) for name in labels])
    asked = others.join(truth, "business_id", "left").select("review_id", F.explode(pairs).alias("l")).select("review_id", "l.*")
    scores = keep(classify.apply_bernoulli_nb(terms, classes, presence, asked), "scores")
    write_parquet(nb_report(scores.where("y is not null")), f"{run_dir}/report")
    return scores


def _scored_methods(fit: TopicFit, vectors: DataFrame, topic_vectors: DataFrame, query: str) -> DataFrame:
    """(method, review_id, raw, score) for the semantic and topic methods."""
    semantic = topics.query_topics(topic_vectors, topics.query_vector(vectors, query)).withColumn(
        "query", F.lit("semantic")
    )
    own = _topic_weights(fit, query).withColumn("query", F.lit("topic"))
    both = semantic.select("query", "topic", "weight").unionByName(own.select("query", "topic", "weight"))
    return topics.score_reviews(both, fit.review_topics).withColumnRenamed("query", "method")


def _method_evaluation(scored: DataFrame, reviews: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    with_y = scored.join(reviews.select("review_id", "business_id"), "review_id").join(
        labels.select("business_id", F.col(label).alias("y")), "business_id"
    )
    ranked = metrics.ranking_metrics(with_y, "score", "y", ["method"])
    thresholds = metrics.threshold_metrics(with_y, 0.9999, "score", "y", ["method"])
    return ranked.join(thresholds, "method").withColumn("label", F.lit(label))


def retrieval_metrics_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY,
                             label: str = "show") -> DataFrame:
    fit, vectors, topic_vectors = _vectors_and_topics(spark, tables_dir, city)
    labels = corpus.category_labels(read_table(spark, tables_dir, "business"))
    evaluated = _method_evaluation(_scored_methods(fit, vectors, topic_vectors, query), fit.reviews, labels, label)
    return evaluated.select("method", "label", "rows", "positives", "average_precision", "roc_auc", "log_loss")


def threshold_metrics_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY,
                             label: str = "show") -> DataFrame:
    fit, vectors, topic_vectors = _vectors_and_topics(spark, tables_dir, city)
    labels = corpus.category_labels(read_table(spark, tables_dir, "business"))
    evaluated = _method_evaluation(_scored_methods(fit, vectors, topic_vectors, query), fit.reviews, labels, label)
    return evaluated.select("method", "label", "accuracy", "precision", "recall", "predicted_positive", "actual_positive")


def top_reviews(scored: DataFrame, reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-scoring reviews per method (score desc, review_id asc) with their text."""
    order = Window.partitionBy("method").orderBy(F.col("score").desc(), F.col("review_id").asc())
    best = scored.filter(F.col("score").isNotNull()).withColumn("rank", F.row_number().over(order)).filter(
        F.col("rank") <= n
    )
    return best.join(reviews.select("review_id", "text"), "review_id").select(
        "method", F.col("rank").cast("int"), "review_id", "score", "text"
    )


def top_reviews_report(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY) -> DataFrame:
    fit, vectors, topic_vectors = _vectors_and_topics(spark, tables_dir, city)
    return top_reviews(_scored_methods(fit, vectors, topic_vectors, query), fit.reviews)


def review_search(spark: SparkSession, tables_dir: str, city: str = "Toronto", query: str = DEFAULT_QUERY,
                  label: str = "show", nb_labels: Sequence[str] = NB_LABELS, passes: int = 20) -> DataFrame:
    """Whole job: retrieval for ``query`` in ``city`` and its evaluation, with all tables written."""
    ensure_checkpoint_dir(spark)
    run_dir = new_run_dir(spark, "review_search")
    extract_path = write_parquet(extract_from_tables(spark, tables_dir, city), f"{run_dir}/city_extract")
    extract = spark.read.schema(CITY_EXTRACT).parquet(extract_path)
    reviews = corpus.retrieval_corpus(extract).checkpoint()
    lexicon = read_table(spark, tables_dir, "lexicon")
    fit = fit_topics(spark, reviews, lexicon, passes=passes)
    vectors = fit_vectors(spark, fit)
    topic_vectors = topics.topic_embeddings(fit.topic_terms, vectors).checkpoint()
    labels = corpus.category_labels(read_table(spark, tables_dir, "business"))

    scored = _scored_methods(fit, vectors, topic_vectors, query)
    scored_path = write_parquet(scored, f"{run_dir}/scores")
    scored = spark.read.parquet(scored_path)

    wide = (
        scored.groupBy("review_id")
        .pivot("method", ["semantic", "topic"])
        .agg(F.first("score"))
        .join(reviews.select("review_id", "business_id"), "review_id")
        .join(labels, "business_id")
    )
    write_parquet(wide, f"{run_dir}/scored_reviews")
    write_parquet(top_reviews(scored, reviews), f"{run_dir}/top_reviews")

    evaluated = _method_evaluation(scored, reviews, labels, label).select(
        "method", "label", "rows", "positives", "average_precision", "roc_auc", "log_loss", "accuracy"
    )
    presence = fit.bow.select("review_id", "term")
    nb = classify.bernoulli_nb_scores(presence, _labelled(reviews, labels, nb_labels), fit.vocab)
    nb_eval = metrics.ranking_metrics(nb, "probability", "y", ["label"]).join(
        nb.groupBy("label").agg(
            F.avg(((F.col("probability") > 0.5).cast("int") == F.col("y")).cast("double")).alias("accuracy")
        ),
        "label",
    ).select(F.lit("nb").alias("method"), "label", "rows", "positives", "average_precision", "roc_auc", "log_loss", "accuracy")
    result_path = write_parquet(evaluated.unionByName(nb_eval), f"{run_dir}/evaluation")
    return spark.read.parquet(result_path)
