"""K-means segmentation of the stock by price, mileage and age."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, floor, lit, log, stddev_pop

from forecourt.functions.dates import age_in_months
from forecourt.sources.scratch import materialize


def market_segments(
    cars: DataFrame,
    as_of: date,
    num_segments: int = 8,
    seed: int = 1,
    cells_per_stddev: int = 16,
) -> DataFrame:
    """Assign a ``segment`` to each unsold car that has a positive price and a valid model year.

    Log price, mileage and age are standardised and binned into a grid with ``cells_per_stddev``
    cells per standard deviation. Centroids are fitted on the cells, weighted by car count, so the
    cost of an iteration is independent of stock size. Each car is then assigned to its nearest
    centroid.
    """
    stock = materialize(
        cars.filter(~F.col("is_sold") & (F.col("price") > 0))
        .withColumn("age_months", age_in_months(F.col("model_year"), lit(as_of)))
        .select("id", "price", "km", "age_months")
        .dropna()
    )
    features = [log("price"), F.col("km"), F.col("age_months")]
    row_count, means, stddevs = stock.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if not row_count:
        return stock.withColumn("segment", lit(0))

    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, mean, stddev in zip(features, means, stddevs)
    ]
    cells = stock.groupBy(*(floor(value * cells_per_stddev) for value in scaled)).agg(
        array_to_vector(array(*map(avg, scaled))).alias("features"),
        count("*").alias("cars"),
    )
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=0.01,
        solver="row",
        weightCol="cars",
        predictionCol="segment",
    )
    model = kmeans.fit(cells.select("features", "cars"))
    features_df = stock.withColumn("features", array_to_vector(array(*scaled)))
    return model.transform(features_df).drop("features")
