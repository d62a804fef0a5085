"""Models for what the business rules don't cover: prices, payment risk, job types, demand and kits.

All are trained with MLlib on the cluster. Where a model is evaluated on held-out jobs, the test set
is the jobs dated on or after the 25th of a month, so both splits cover every season. Each Spark job
publishes its model or plan with a ``figures`` table of metrics comparing it with a naive baseline.
"""

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    cos,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log2,
    lower,
    nullifzero,
    percentile_approx,
    pmod,
    regexp_extract_all,
    sequence,
    sin,
    sqrt,
    substring_index,
    trunc,
    var_pop,
    when,
    zeroifnull,
)

from crewledger.functions.rules import TARIFF_TYPES, total_length
from crewledger.sources import schemas
from crewledger.sources.schemas import LENGTH_COLUMNS
from crewledger.sources.versions import (
    ensure_checkpoint_dir,
    new_version,
    resolve_table_paths,
)

FIRST_TEST_DAY = 25

# Matches a word in any alphabet.
WORD_PATTERN = r"\p{L}+"


def predict_manual_costs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a regression on manually priced jobs and predict the cost of every custom job.

    The model is linear in materials, cameras and crew size; null and negative values count as 0.
    Lengths are sometimes entered a hundred times too large, so it is fitted by iteratively
    reweighted least squares (IRLS) to downweight outliers. Writes ``figures`` and, if there is
    training data, a ``model`` that scores raw rows.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    costs = spark.read.schema(schemas.COSTS).parquet(*paths["costs"])
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    ensure_checkpoint_dir(spark)

    input_cols = [*LENGTH_COLUMNS, "camera", "crew_size"]
    split_name = (
        when(col("job_cost").isNull(), "unpriced")
        .when(dayofmonth("job_date") >= FIRST_TEST_DAY, "test")
        .otherwise("train")
    )
    crews = executants.groupBy(col("job").alias("job_id")).agg(
        count("*").alias("crew_size")
    )
    custom_jobs = (
        jobs.filter(~col("type_id").isin(TARIFF_TYPES))
        .withColumnRenamed("id", "job_id")
        .join(expendables, "job_id")
        .join(costs, "job_id")
        .join(crews, "job_id", "left")
        .select(
            "job_id",
            split_name.alias("split_name"),
            "job_cost",
            col("job_cost").cast("double").alias("label"),
            *input_cols,
        )
        .checkpoint()
    )

    # MLlib can persist a column expression with a model only as a SQL statement.
    impute_sql = ", ".join(
        f"DOUBLE(GREATEST({name}, 0)) AS known_{name}" for name in input_cols
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"known_{name}" for name in input_cols], outputCol="features"
        ),
    ]
    clip_at_zero = SQLTransformer(
        statement="SELECT *, GREATEST(prediction, 0) AS predicted_cost FROM __THIS__"
    )
    features_df = PipelineModel(feature_stages).transform(custom_jobs)
    train_df = features_df.filter(col("split_name") == "train")

    # Scale each column by the median of its nonzero values, so a rarely used material isn't treated
    # as an outlier.
    values = [F.abs("label"), *[col(f"known_{name}") for name in input_cols]]
    median_cost, *scales = train_df.agg(
        percentile_approx("label", 0.5),
        *[
            coalesce(percentile_approx(nullifzero(value), 0.5), lit(1))
            for value in values
        ],
    ).first()

    with new_version(spark, output_dir, paths) as version:
        predictions = custom_jobs.withColumn("predicted_cost", lit(None).cast("double"))
        if median_cost is not None:
            # The first fit downweights extreme values; later fits downweight large residuals.
            regression = LinearRegression(
                solver="normal", weightCol="weight", regParam=1e-6
            )
            outlier_score = sum(
                (value / scale) ** 2 for value, scale in zip(values, scales)
            )
            fitted = regression.fit(
                train_df.withColumn("weight", (1 + outlier_score) ** -1.5)
            )
            for _ in range(3):
                residual = (col("label") - col("prediction")) / (0.25 * scales[0])
                weighted_df = fitted.transform(train_df).withColumn(
                    "weight", 1 / (1 + residual**2)
                )
                fitted = regression.fit(weighted_df.drop("prediction"))
            model = PipelineModel([*feature_stages, fitted, clip_at_zero])
            model.save(f"{version}/model")
            predictions = model.transform(custom_jobs)

        metrics = predictions.filter(col("split_name") == "test").agg(
            count("*").alias("test_rows"),
            avg(F.abs(col("label") - col("predicted_cost"))).alias("mean_error"),
            avg(F.abs(col("label") - lit(median_cost))).alias("baseline_mean_error"),
        )
        metrics.write.parquet(f"{version}/figures.parquet")
    return predictions.select("job_id", "split_name", "job_cost", "predicted_cost")


def risk_features() -> Column:
    """Build the risk model's feature terms: job type, month, quarter, town and comment tokens."""
    categoricals = array(
        concat_ws("=", lit("type"), "type_id"),
        concat_ws("=", lit("month"), trunc("job_date", "month")),
        concat_ws("=", lit("quarter"), trunc("job_date", "quarter")),
        concat_ws("=", lit("town"), lower(substring_index("address", ",", 1))),
    )
    text = lower(coalesce("job_comment", lit("")))
    return concat(categoricals, regexp_extract_all(text, lit(WORD_PATTERN), 0)).alias(
        "terms"
    )


def predict_unpaid_jobs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every job with the probability that its customer hasn't paid.

    Feature hashing gives the logistic regression a fixed size, and unseen values need no special
    handling. Writes ``figures`` and a ``model`` that scores any rows with ``risk_features``.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    ensure_checkpoint_dir(spark)

    split_name = (
        when(col("is_paid").isNull(), "unknown")
        .when(dayofmonth("job_date") >= FIRST_TEST_DAY, "test")
        .otherwise("train")
    )
    examples = jobs.select(
        col("id").alias("job_id"),
        split_name.alias("split_name"),
        (~col("is_paid")).alias("unpaid"),
        (~col("is_paid")).cast("double").alias("label"),
        risk_features(),
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
    )
    examples = hasher.transform(examples).drop("terms").checkpoint()
    output_cols = ["job_id", "split_name", "unpaid"]

    # Add one empty example per class so the model can be fitted even if a class is missing.
    dummy_df = spark.createDataFrame(
        [(0.0, []), (1.0, [])], "label double, terms array<string>"
    )
    train_df = (
        examples.filter(col("split_name") == "train")
        .select("label", "features")
        .union(hasher.transform(dummy_df).drop("terms").coalesce(1).checkpoint())
    )
    train_count = train_df.count()

    # L2 regularization acts as a fixed prior on each coefficient, so it weakens as the data grows.
    lr = LogisticRegression(
        regParam=10 / train_count, standardization=False, maxIter=25, tol=1e-4
    )
    with new_version(spark, output_dir, paths) as version:
        PipelineModel([hasher, lr.fit(train_df)]).save(f"{version}/model")
        # Score with the reloaded model to avoid serializing the training summary into every task.
        model = PipelineModel.load(f"{version}/model").stages[-1]
        scored_df = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )

        test_df = scored_df.filter(col("split_name") == "test")
        area_under_roc = BinaryClassificationEvaluator(
            rawPredictionCol="risk"
        ).evaluate(test_df)
        metrics = test_df.agg(
            count("*").alias("test_rows"),
            lit(area_under_roc).alias("area_under_roc"),
            avg("risk").alias("mean_risk"),
            avg("label").alias("unpaid_share"),
        )
        metrics.write.parquet(f"{version}/figures.parquet")
    return scored_df.select(*output_cols, "risk")


def type_features() -> Column:
    """Build the job type model's feature terms: log2-bucketed quantities and comment tokens."""
    log_buckets = array(
        [
            concat_ws("=", lit(name), floor(log2(F.abs(col(name).cast("double")) + 1)))
            for name in [*LENGTH_COLUMNS, "camera"]
        ]
    )
    text = lower(coalesce("job_comment", lit("")))
    return concat(log_buckets, regexp_extract_all(text, lit(WORD_PATTERN), 0)).alias(
        "terms"
    )


def suggest_job_type(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on existing jobs and suggest a job type for every request.

    Naive Bayes is trained in one pass, and a request's stated type is used only for evaluation.
    Writes ``figures`` and a ``model`` that scores any rows with ``type_features``.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    requests = spark.read.schema(schemas.JOB_REQUESTS).parquet(*paths["job_requests"])
    job_types = spark.read.schema(schemas.JOB_TYPES).parquet(*paths["job_types"])
    ensure_checkpoint_dir(spark)

    types_by_name = job_types.groupBy("type_name").agg(
        F.min("id").alias("stated_type_id")
    )
    request_features = (
        requests.select(
            "request_id", "type_name", "job_comment", *LENGTH_COLUMNS, "camera"
        )
        .distinct()
        .withColumn("type_name", lower("type_name"))
        .join(types_by_name, "type_name", "left")
        .select("request_id", "stated_type_id", type_features())
    )
    train_df = (
        jobs.withColumnRenamed("id", "job_id")
        .join(expendables, "job_id")
        .select(col("type_id").cast("string"), type_features())
    )
    indexer = StringIndexer(inputCol="type_id", outputCol="label").fit(train_df)

    with new_version(spark, output_dir, paths) as version:
        predictions = request_features.withColumn("suggestion", lit(None))
        if indexer.labels:
            stages = [
                HashingTF(
                    inputCol="terms",
                    outputCol="features",
                    numFeatures=1 << 14,
                    binary=True,
                ),
                NaiveBayes(smoothing=0.05),
                IndexToString(
                    inputCol="prediction", outputCol="suggestion", labels=indexer.labels
                ),
            ]
            model = Pipeline(stages=stages).fit(indexer.transform(train_df))
            model.save(f"{version}/model")
            predictions = model.transform(request_features)

        suggestions = (
            predictions.withColumn("suggested_type_id", col("suggestion").cast("long"))
            .select("request_id", "stated_type_id", "suggested_type_id")
            .checkpoint()
        )
        metrics = (
            suggestions.filter(col("stated_type_id").isNotNull())
            .groupBy("stated_type_id")
            .agg(
                count("*").alias("requests"),
                count_if(col("suggested_type_id") == col("stated_type_id")).alias(
                    "hits"
                ),
            )
            .agg(
                F.sum("requests").alias("test_rows"),
                (F.sum("hits") / F.sum("requests")).alias("accuracy"),
                (F.max("requests") / F.sum("requests")).alias("baseline_accuracy"),
            )
        )
        metrics.write.parquet(f"{version}/figures.parquet")
    return suggestions


def forecast_daily_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2022, 4, 1),
    horizon_days: int = 91,
    half_life_days: int = 365,
) -> DataFrame:
    """Forecast daily job counts by job type from ``cut_off`` on, alongside the actual counts.

    Weekly volume over the full history is fitted with a linear trend and yearly seasonality whose
    amplitude changes over time. It is then allocated by weekday and job type share. Weights decay
    exponentially, halving every ``half_life_days``, and regularization suppresses seasonality until
    there is enough history to estimate it. Writes ``forecast`` and ``figures``.
    """
    paths = resolve_table_paths(spark, input_dir)
    jobs = spark.read.schema(schemas.JOBS).parquet(*paths["jobs"])
    ensure_checkpoint_dir(spark)

    # Days are offsets from the cut-off, so historical days are negative. Aggregate once to one row
    # per type and day; everything below reads from that aggregate.
    daily_counts = (
        jobs.filter(col("job_date") < cut_off + timedelta(days=horizon_days))
        .groupBy("type_id", datediff("job_date", lit(cut_off)).alias("day"))
        .agg(count("*").alias("jobs"))
        .checkpoint()
    )
    history = daily_counts.filter(col("day") < 0)
    first_day, last_day = (
        day or -1 for day in history.agg(F.min("day"), F.max("day")).first()
    )
    time_decay = F.pow(0.5, greatest(last_day - col("day"), lit(0)) / half_life_days)
    weighted_jobs = F.sum(col("jobs") * time_decay)
    total_jobs = history.agg(weighted_jobs).first()[0] or 1

    # Collapse each gap of empty weeks into one observation at its midpoint, weighted by log length,
    # so a centuries-long gap from a mistyped year isn't fitted as a drop in demand. The
    # unpartitioned window processes only one row per week.
    week = col("week")
    next_week = col("next_week")
    week_coverage = least((7 * week + 7 - first_day) / 7, lit(1))
    active_weeks = (
        history.select(floor(col("day") / 7).alias("week"), "jobs")
        # Always include the last week as an observation, even if it has no jobs.
        .union(spark.range(-1, 0, numPartitions=1).withColumn("jobs", lit(0)))
        .groupBy("week")
        .agg(F.sum("jobs").alias("jobs"))
        .withColumn("next_week", lead("week").over(Window.orderBy("week")))
    )
    gaps = active_weeks.filter(next_week > week + 1).select(
        3.5 * (week + next_week) + 3, lit(0), log2(next_week - week)
    )
    weekly_df = (
        active_weeks.select(7 * week + 3, col("jobs") / week_coverage, week_coverage)
        .union(gaps)
        .toDF("day", "label", "weight")
        .withColumn("weight", col("weight") * time_decay)
        .checkpoint()
    )

    # Scale up the trend feature so that regularization barely affects it.
    years = col("day") / 365.25
    fourier_terms = [sin(2 * math.pi * years), cos(2 * math.pi * years)]
    terms = [10 * years, *fourier_terms, *[years * term for term in fourier_terms]]
    terms = {f"term_{i}": term for i, term in enumerate(terms)}
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")

    # MLlib divides the penalty by the label's standard deviation and the loss by the total weight.
    # Cancel both so the penalty weighs as much as one recent week, regardless of job volume.
    moments = [F.sum(col("weight") * col("label") ** power) for power in range(3)]
    weight_sum, label_sum, label_sq_sum = weekly_df.agg(*moments).first()
    label_std = math.sqrt(
        max(label_sq_sum / weight_sum - (label_sum / weight_sum) ** 2, 0)
    )
    regression = LinearRegression(
        solver="normal",
        weightCol="weight",
        regParam=label_std / weight_sum,
        standardization=False,
    )
    volume_model = regression.fit(assembler.transform(weekly_df.withColumns(terms)))

    weekday = pmod("day", lit(7)).alias("weekday")
    weekday_shares = history.groupBy(weekday).agg(
        (weighted_jobs / total_jobs).alias("day_share")
    )
    horizon_df = (
        history.groupBy("type_id")
        .agg(
            (weighted_jobs / total_jobs).alias("type_share"),
            (F.sum("jobs") / -first_day).alias("baseline_jobs"),
        )
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select("*", weekday)
        .join(weekday_shares, "weekday", "left")
        .join(daily_counts, ["type_id", "day"], "left")
    )
    expected = col("prediction") * col("type_share") * col("day_share")
    forecast = volume_model.transform(
        assembler.transform(horizon_df.withColumns(terms))
    ).select(
        "type_id",
        date_add(lit(cut_off), "day").alias("job_date"),
        zeroifnull("jobs").alias("actual_jobs"),
        greatest(expected, lit(0.0)).alias("forecast_jobs"),
        "baseline_jobs",
    )

    with new_version(spark, output_dir, paths) as version:
        forecast.write.parquet(f"{version}/forecast.parquet")
        forecast = spark.read.schema(forecast.schema).parquet(
            f"{version}/forecast.parquet"
        )
        actual = col("actual_jobs")
        metrics = forecast.agg(
            avg(F.abs(actual - col("forecast_jobs"))).alias("mean_error"),
            avg(F.abs(actual - col("baseline_jobs"))).alias("baseline_mean_error"),
        )
        metrics.write.parquet(f"{version}/figures.parquet")
    return forecast.drop("baseline_jobs")


def cluster_material_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, kits: int = 4
) -> DataFrame:
    """Cluster jobs by their mix of cables and conduits, to design a few standard kits.

    A job's profile is each length as a fraction of the total. K-means is trained on the distinct
    profiles, weighted by job count. Every job is then assigned to the nearest cluster (kit). Writes
    each kit's mean profile and job count as ``kits``.
    """
    paths = resolve_table_paths(spark, input_dir)
    expendables = spark.read.schema(schemas.EXPENDABLES).parquet(*paths["expendables"])
    ensure_checkpoint_dir(spark)

    profiles = (
        expendables.withColumn("total_length", total_length().cast("int"))
        .filter((col("total_length") > 0) & (least(*LENGTH_COLUMNS) >= 0))
        .withColumns({name: col(name) / col("total_length") for name in LENGTH_COLUMNS})
    )
    assembler = VectorAssembler(inputCols=LENGTH_COLUMNS, outputCol="features")
    train_df = profiles.groupBy(*LENGTH_COLUMNS).count().orderBy(*LENGTH_COLUMNS)
    train_df = assembler.transform(train_df).checkpoint()
    [profile_std] = train_df.agg(
        sqrt(sum(var_pop(name) for name in LENGTH_COLUMNS))
    ).first()

    if not profile_std:
        assignments = profiles.withColumn("kit", lit(0))
    else:
        # K-means can converge to a poor local optimum, so keep the best of several seeds. Use the
        # row solver because it handles having fewer distinct profiles than clusters.
        k_means = KMeans(
            k=kits,
            weightCol="count",
            predictionCol="kit",
            tol=0.005 * profile_std,
            solver="row",
        )
        models = [k_means.setSeed(seed).fit(train_df) for seed in range(3)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(assembler.transform(profiles))

    centroids = assignments.groupBy("kit").agg(
        count("*").alias("jobs"),
        *[avg(name).alias(f"mean_{name}") for name in LENGTH_COLUMNS],
    )
    with new_version(spark, output_dir, paths) as version:
        centroids.write.parquet(f"{version}/kits.parquet")
    centroids = spark.read.schema(centroids.schema).parquet(f"{version}/kits.parquet")

    squared_diffs = [(col(name) - col(f"mean_{name}")) ** 2 for name in LENGTH_COLUMNS]
    # The centroids are safe to broadcast: one row per kit.
    return assignments.join(broadcast(centroids), "kit").select(
        "job_id", "total_length", "kit", sqrt(sum(squared_diffs)).alias("distance")
    )
