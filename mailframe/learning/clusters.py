"""Cluster sender hosts by message content."""

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct
from pyspark.sql.types import StructField, StructType

from mailframe.learning.terms import count_host_terms, terms, text_features
from mailframe.sources.scratch import materialize

# Every task holds the dense centroids in memory, so use fewer hash buckets than the classifiers.
DIMENSIONS = 2**13

# The lower bound prevents zero vectors, for which cosine distance is undefined. The upper bound
# limits the weight of very rare words, which carry no information about similarity.
_IDF_RANGE = (0.01, 2.0)


def cluster_hosts(
    messages: DataFrame, addresses: DataFrame, num_clusters: int = 12, seed: int = 1
) -> DataFrame:
    """Return each sender host with its `num_messages` and a `cluster_id` below `num_clusters`.

    A host's features count how many of its messages contain each word in the subject or body.
    """
    term_counts = count_host_terms(
        messages, addresses, terms(text_features(), places=DIMENSIONS)
    )
    host_vectors = materialize_count_vectors(
        term_counts, ["host_name"], F.max("count").alias("num_messages")
    )
    return assign_clusters(host_vectors, num_clusters, seed).drop("counts")


def materialize_count_vectors(
    term_counts: DataFrame, keys: list[str], extra_agg: Column
) -> DataFrame:
    """Aggregate `term` and `count` rows into one sparse `counts` vector per key, plus `extra_agg`."""
    # Terms are already aggregated, so each list has at most DIMENSIONS entries, even for hot keys.
    entries = sort_array(collect_list(struct("term", "count")))
    aggregated = term_counts.groupBy(*keys).agg(extra_agg, entries.alias("entries"))
    # Match the Parquet layout of a sparse vector, so it can be read back as one without a Python UDF.
    vector_struct = struct(
        lit(0).cast("byte").alias("type"),
        lit(DIMENSIONS).alias("size"),
        col("entries.term").alias("indices"),
        col("entries.count").cast("array<double>").alias("values"),
    )
    schema = StructType(
        [*aggregated.drop("entries").schema, StructField("counts", VectorUDT())]
    )
    return materialize(
        aggregated.withColumn("counts", vector_struct).drop("entries"), read_as=schema
    )


def assign_clusters(
    texts: DataFrame,
    num_clusters: int,
    seed: int,
    weight: str = "",
    trial_factor: int = 1,
) -> DataFrame:
    """Add a `cluster_id` using spherical k-means on the TF-IDF-weighted `counts` vectors.

    `weight` optionally names a sample weight column. K-means tends to split large clusters and
    miss small ones. To mitigate this, set `trial_factor` to fit that many times the requested
    number of clusters and then merge the most similar ones.
    """
    if texts.isEmpty():
        return texts.withColumn("cluster_id", lit(0))
    idf_weights = IDF(inputCol="counts").fit(texts).idf.toArray().clip(*_IDF_RANGE)
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    )
    features_df = idf_scaler.transform(texts)
    # The block solver fails when there are fewer distinct texts than clusters.
    kmeans = KMeans(
        k=num_clusters * trial_factor, seed=seed, distanceMeasure="cosine", solver="row"
    )
    model = kmeans.setWeightCol(weight).fit(features_df)
    cluster_mapping = lit(
        _merged(
            np.array(model.clusterCenters()), model.summary.clusterSizes, num_clusters
        )
    )
    assigned = model.transform(features_df).withColumn(
        "cluster_id", cluster_mapping[col("prediction")]
    )
    if trial_factor > 1:
        assigned = _reassign_clusters(assigned.drop("prediction"))
    return assigned.drop("features", "prediction")


def _reassign_clusters(texts: DataFrame) -> DataFrame:
    """Reassign texts to merged clusters using complement naive Bayes, regardless of cluster size."""
    classifier = NaiveBayes(labelCol="cluster_id", modelType="complement")
    predictions = (
        classifier.fit(texts).transform(texts).drop("probability", "rawPrediction")
    )
    return predictions.withColumn("cluster_id", col("prediction").cast("int"))


def _merged(centroids: np.ndarray, sizes: list[int], num_clusters: int) -> list[int]:
    """Greedily merge clusters by lowest similarity loss and return each centroid's final cluster."""
    cluster_sums = centroids * np.array(sizes)[: len(centroids), None]
    cluster_ids = np.arange(len(centroids))
    while len(cluster_sums) > num_clusters:
        dot_products = cluster_sums @ cluster_sums.T
        squared_norms = np.diag(dot_products)
        norm_sums = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
        loss = norm_sums - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * dot_products
        )
        loss[np.tril_indices(len(loss))] = np.inf
        target, source = np.unravel_index(loss.argmin(), loss.shape)
        cluster_sums[target] += cluster_sums[source]
        cluster_sums = np.delete(cluster_sums, source, axis=0)
        cluster_ids = np.where(
            cluster_ids == source, target, cluster_ids - (cluster_ids > source)
        )
    return cluster_ids.tolist()
