"""Word embeddings learned from transcripts, and k-means clustering of videos by mean embedding."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkgauge.functions.arrays import bind_once
from talkgauge.functions.text import terms
from talkgauge.operators.dictionary import with_embedding
from talkgauge.operators.graphs import to_bidirectional_edges
from talkgauge.operators.groups import lookup_join
from talkgauge.sources.workspace import checkpoint
from talkgauge.workers import run_concurrently

_SEED = 7
# A low-weight self-loop ensures that terms without neighbours still get a vector.
_SELF_WEIGHT = 1e-3


def _vector_sum(vector_col: str, dimensions: int, weight: str = "1.0D") -> Column:
    """Return an element-wise weighted sum, using built-in aggregates to allow map-side aggregation."""
    return F.expr(
        f"array({', '.join(f'sum({weight} * {vector_col}[{i}])' for i in range(dimensions))})"
    )


def _l2_normalize(vector: Column) -> Column:
    def normalize(values: Column) -> Column:
        norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
        return bind_once(norm, lambda length: F.transform(values, lambda x: x / length))

    return bind_once(vector, normalize)


def _count_cooccurrences(texts: DataFrame, window: int) -> DataFrame:
    """Count term pairs ``a`` <= ``b`` within ``window`` tokens. Rows with a null ``b`` are unigram counts."""

    def zip_with_context(words: Column) -> Column:
        size = F.array_size(words)
        shifted = (
            F.slice(words, distance + 1, size) for distance in range(1, window + 1)
        )
        return F.arrays_zip(words, *shifted)

    context_cols = [f"later_{distance}" for distance in range(window)]
    contexts = texts.select(
        F.inline(bind_once(terms(F.col("text")), zip_with_context)).alias(
            "word", *context_cols
        )
    )
    word, other = F.col("word"), F.col("other")
    greater = F.when(other.isNotNull(), F.greatest(word, other))
    return (
        contexts.select(
            word,
            F.posexplode(F.array(F.lit(None), *context_cols)).alias(
                "distance", "other"
            ),
        )
        .filter((F.col("distance") == 0) | (other != word))
        .groupBy(F.least(word, other).alias("a"), greater.alias("b"))
        .count()
    )


def learn_word_vectors(
    texts: DataFrame,
    dimensions: int = 32,
    min_count: int = 5,
    window: int = 2,
    iterations: int = 2,
) -> DataFrame:
    """Learn a unit-length ``embedding`` for each term whose frequency ``n`` is at least ``min_count``.

    Runs FastRP (Chen et al., 2019) on the word co-occurrence graph, weighted by positive pointwise
    mutual information. Each term is initialized with a pseudo-random vector derived from its hash,
    and each iteration replaces it with the weighted sum of its neighbours' vectors. Unlike Spark's
    Word2Vec, this keeps the vocabulary and the vectors distributed.
    """
    counts = checkpoint(_count_cooccurrences(texts, window))
    unigrams = counts.filter(F.col("b").isNull()).select("a", "count")
    vocabulary = unigrams.filter(F.col("count") >= min_count)
    pairs = lookup_join(
        counts.dropna(),
        unigrams.agg(F.sum("count").cast("double").alias("n_tokens")),
        [],
    )
    for term_col in "ab":
        pairs = pairs.join(vocabulary.toDF(term_col, f"n_{term_col}"), term_col)
    expected_count = 2 * window * (F.col("n_a") / F.col("n_tokens")) * F.col("n_b")
    weight = F.log1p("count") * F.log(F.col("count") / expected_count)
    edges = pairs.select("a", "b", weight.alias("weight")).filter(F.col("weight") > 0)
    self_loops = vocabulary.select(
        F.lit(_SELF_WEIGHT).alias("weight"),
        F.col("a").alias("node"),
        F.col("a").alias("neighbour"),
    )
    graph = checkpoint(to_bidirectional_edges(edges).unionByName(self_loops))

    def aggregate_neighbours(edge_vectors: DataFrame) -> DataFrame:
        sums = edge_vectors.groupBy("node").agg(
            _vector_sum("vector", dimensions, "weight").alias("vector")
        )
        return sums.select(
            F.col("node").alias("neighbour"),
            _l2_normalize(F.col("vector")).alias("vector"),
        )

    signs = ", ".join(
        f"getbit(xxhash64(neighbour, {i // 64}), {i % 64}) - 0.5D"
        for i in range(dimensions)
    )
    vectors = aggregate_neighbours(
        graph.withColumn("vector", F.expr(f"array({signs})"))
    )
    for _ in range(iterations - 1):
        vectors = aggregate_neighbours(lookup_join(graph, vectors, ["neighbour"]))
    embeddings = vectors.select("neighbour", F.col("vector").cast("array<float>"))
    return vocabulary.toDF("term", "n").join(
        embeddings.toDF("term", "embedding"), "term"
    )


def video_vectors(transcripts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return the count (``n_known``) and mean ``vector`` of each transcript's in-vocabulary terms.

    Transcripts with no in-vocabulary terms are dropped.
    """
    first_row = word_vectors.first()
    dimensions = len(first_row.embedding) if first_row else 1
    doc_terms = transcripts.select(
        "doc_id", F.explode(terms(F.col("text"))).alias("term")
    )
    return (
        with_embedding(doc_terms, word_vectors)
        .groupBy("doc_id")
        .agg(
            F.count("embedding").alias("n_known"),
            _vector_sum("embedding", dimensions).alias("vector"),
        )
        .filter(F.col("n_known") > 0)
        .withColumn(
            "vector", F.transform("vector", lambda total: total / F.col("n_known"))
        )
    )


def _converged_fraction(clustered: DataFrame) -> float:
    """Return the fraction of rows whose ``vector`` is assigned to its nearest centroid, including ties."""
    aggs = _vector_sum("vector", len(clustered.first().vector)), F.count("*")
    centroids = {
        cluster: [x / n for x in total]
        for cluster, total, n in clustered.groupBy("cluster_no").agg(*aggs).collect()
    }

    def squared_distance(_: Column, centroid: Column) -> Column:
        return F.aggregate(
            F.zip_with("vector", centroid, lambda x, y: (x - y) ** 2),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    distances = F.transform_values(
        F.map_from_arrays(F.lit(list(centroids)), F.lit(list(centroids.values()))),
        squared_distance,
    )
    is_converged = bind_once(
        distances,
        lambda dists: dists[F.col("cluster_no")] <= F.array_min(F.map_values(dists)),
    )
    return clustered.agg(F.avg(is_converged.cast("int"))).first()[0]


def cluster_videos(
    transcripts: DataFrame,
    word_vectors: DataFrame,
    k: int = 12,
    iterations: int = 30,
    starts: int = 2,
    min_converged_fraction: float = 0.97,
) -> DataFrame:
    """Assign a ``cluster_no`` to each transcript with in-vocabulary terms, using k-means on mean vectors.

    A poor initialization can merge two subjects into one cluster, so the lowest-cost model of
    ``starts`` runs is used. ``iterations`` is doubled until k-means converges or at least
    ``min_converged_fraction`` of the videos are assigned to their nearest centroid.
    """
    vectors = checkpoint(video_vectors(transcripts, word_vectors))
    points = vectors.withColumn("features", array_to_vector("vector"))
    if points.isEmpty():
        return points.select("doc_id", "n_known", F.lit(0).alias("cluster_no"))
    while True:
        # Spark's block solver fails if initialization yields fewer than k distinct centroids.
        k_means = partial(
            KMeans, k=k, maxIter=iterations, solver="row", predictionCol="cluster_no"
        )
        fits = (partial(k_means(seed=_SEED + i).fit, points) for i in range(starts))
        best = min(
            run_concurrently(points.sparkSession, *fits),
            key=lambda model: model.summary.trainingCost,
        )
        clustered = best.transform(points)
        if (
            best.summary.numIter < iterations
            or _converged_fraction(clustered) >= min_converged_fraction
        ):
            return clustered.select("doc_id", "n_known", "cluster_no")
        iterations *= 2
