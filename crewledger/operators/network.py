"""Collaboration graph analysis: worker pairs, standing teams and centrality.

Generating a crew's pairs is quadratic in its size, so crews are split at ``LARGE_CREW_THRESHOLD``.
Up to that size each assignment yields a bounded number of pairs, and the cost is linear in the
table size. Results for larger crews are still exact, but each Spark job avoids generating their
pairs where possible and distributes the rest over many tasks. Workers in exactly the same large
crews form a *cohort*, which is processed through a single representative, its ``leader``.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from crewledger.functions.graphs import connected_components
from crewledger.functions.salting import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)
from crewledger.sources import schemas
from crewledger.sources.versions import (
    ensure_checkpoint_dir,
    new_scratch_dir,
    resolve_table_paths,
)

LARGE_CREW_THRESHOLD = 100


def split_crews(executants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the worker pairs within small crews, and the members of large crews.

    Pairs have ``worker``, ``partner`` and ``shared_jobs``, with the lower id first. Self-pairs hold
    each worker's job count. Members have ``job``, ``worker`` and ``blocks``, the crew size divided
    by ``LARGE_CREW_THRESHOLD`` and rounded up.

    Both are materialized as scratch tables: they are reused several times, and Spark plans the
    downstream joins much better with accurate size statistics.
    """
    spark = executants.sparkSession
    scratch_dir = new_scratch_dir(spark)

    num_blocks = ceil(F.count("*") / LARGE_CREW_THRESHOLD).alias("blocks")
    large_jobs = executants.groupBy("job").agg(num_blocks).filter(col("blocks") > 1)
    large_jobs.write.parquet(f"{scratch_dir}/large_jobs")
    large_jobs = spark.read.schema(large_jobs.schema).parquet(
        f"{scratch_dir}/large_jobs"
    )

    members = (
        executants.join(large_jobs, "job").select("job", "worker", "blocks").distinct()
    )
    members.write.parquet(f"{scratch_dir}/members")

    pairs = (
        executants.join(large_jobs, "job", "left_anti")
        .groupBy("job")
        .agg(collect_set("worker").alias("crew"))
        .select(explode("crew").alias("worker"), "crew")
        .select("worker", explode("crew").alias("partner"))
        .filter(col("worker") <= col("partner"))
        .groupBy("worker", "partner")
        .agg(F.count("*").alias("shared_jobs"))
    )
    pairs.write.parquet(f"{scratch_dir}/pairs")
    return (
        spark.read.schema(pairs.schema).parquet(f"{scratch_dir}/pairs"),
        spark.read.schema(members.schema).parquet(f"{scratch_dir}/members"),
    )


def pair_large_crew_members(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair ``left`` and ``right`` members on the same job, salting the join key by block."""
    salted_left = left.withColumn("block", pmod(xxhash64("worker"), "blocks"))
    replicated_right = right.select(
        "job",
        col("worker").alias("partner"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
    )
    # Force a sort-merge join: a broadcast would defeat the salting and put a crew in a single task.
    return salted_left.join(replicated_right.hint("merge"), ["job", "block"]).select(
        "worker", "partner"
    )


def assign_cohorts(members: DataFrame, *group_cols: str) -> DataFrame:
    """Group workers into cohorts by their set of large jobs, and by ``group_cols`` if given.

    Returns each ``worker`` with the cohort's ``leader`` (lowest id) and ``heads`` (size). Sets are
    compared by a 128-bit fingerprint to avoid collecting a worker's jobs into a single row.
    """
    ensure_checkpoint_dir(members.sparkSession)
    fingerprint = array(*[bit_xor(xxhash64(lit(seed), "job")) for seed in (0, 1)])
    workers = (
        members.groupBy("worker", *group_cols)
        .agg(fingerprint.alias("crews"))
        .withColumn("salt", compute_salt("worker"))
    )
    cohorts = (
        workers.groupBy("crews", *group_cols)
        .agg(
            F.min("worker").alias("leader"),
            F.count("*").alias("heads"),
            aggregate_salt_mask("salt").alias("salts"),
        )
        .withColumn("salt", explode_salt_mask("salts"))
    )
    return (
        workers.join(cohorts, ["crews", *group_cols, "salt"])
        .select("worker", "leader", "heads")
        .checkpoint()
    )


def crew_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each worker pair's shared job count and the Jaccard similarity of their job sets."""
    paths = resolve_table_paths(spark, input_dir)
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])

    # The output lists every pair, so large crews have to be expanded into pairs too.
    small_crew_pairs, members = split_crews(executants)
    pairs = (
        pair_large_crew_members(members, members)
        .filter(col("worker") < col("partner"))
        .withColumn("shared_jobs", lit(1))
        .unionByName(small_crew_pairs.filter(col("worker") < col("partner")))
        .groupBy(col("worker").alias("worker_a"), col("partner").alias("worker_b"))
        .agg(F.sum("shared_jobs").alias("shared_jobs"))
    )
    workloads = (
        small_crew_pairs.filter(col("worker") == col("partner"))
        .select("worker", "shared_jobs")
        .union(members.select("worker", lit(1)))
        .groupBy("worker")
        .agg(F.sum("shared_jobs"))
        # A separate shuffle lets AQE split join partitions skewed by highly connected workers.
        .hint("rebalance")
    )
    union_size = col("jobs_a") + col("jobs_b") - col("shared_jobs")
    return (
        pairs.join(workloads.toDF("worker_a", "jobs_a"), "worker_a")
        .join(workloads.toDF("worker_b", "jobs_b"), "worker_b")
        .withColumn("overlap", col("shared_jobs") / union_size)
        .select("worker_a", "worker_b", "shared_jobs", "overlap")
    )


def standing_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find teams as the connected components of workers who regularly work together.

    Two workers have an edge if they share at least three jobs and at least 10% of each one's jobs.
    The team id is the lowest worker id, and an isolated worker is a team of one.
    """
    paths = resolve_table_paths(spark, input_dir)
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    workers = spark.read.schema(schemas.WORKERS).parquet(*paths["workers"])

    worker_ids = workers.select(col("id").alias("worker"))
    small_crew_pairs, members = split_crews(executants)
    workloads = (
        small_crew_pairs.filter(col("worker") == col("partner"))
        .select("worker", col("shared_jobs").alias("jobs"), lit(0).alias("large_jobs"))
        .union(members.select("worker", lit(1), lit(1)))
        .groupBy("worker")
        .agg(
            greatest(lit(3), ceil(F.sum("jobs") / 10)).alias("needed"),
            F.sum("large_jobs").alias("large_jobs"),
        )
        .join(worker_ids, "worker")
        .checkpoint()
    )

    # Two workers with no small crew in common can have an edge only if each meets their threshold
    # on large jobs alone. Such workers with the same cohort and threshold are connected to each
    # other and to the same neighbors, so only the leader needs to be paired.
    eligible_workers = workloads.filter(col("large_jobs") >= col("needed"))
    cohorts = assign_cohorts(members.join(eligible_workers, "worker"), "needed")
    is_leader = col("worker") == col("leader")
    leader_jobs = members.join(cohorts.filter(is_leader), "worker", "left_semi")
    max_shared_jobs = col("shared_jobs") + least("large_a", "large_b")
    candidates = (
        pair_large_crew_members(leader_jobs, leader_jobs)
        .withColumn("shared_jobs", lit(0))
        .unionByName(small_crew_pairs)
        .filter(col("worker") < col("partner"))
        .groupBy("worker", "partner")
        .agg(F.sum("shared_jobs").alias("shared_jobs"))
        .join(workloads.toDF("worker", "needed_a", "large_a"), "worker")
        .join(workloads.toDF("partner", "needed_b", "large_b"), "partner")
        .withColumn("needed", greatest("needed_a", "needed_b"))
        .filter(max_shared_jobs >= col("needed"))
        .select(
            "worker", "partner", (col("needed") - col("shared_jobs")).alias("lacking")
        )
        .checkpoint()
    )
    qualified_via_large_crews = (
        candidates.filter(col("lacking") > 0)
        .join(members, "worker")
        .join(
            members.withColumnRenamed("worker", "partner"),
            ["job", "partner"],
            "left_semi",
        )
        .groupBy("worker", "partner", "lacking")
        .count()
        .filter(col("count") >= col("lacking"))
        .drop("count")
    )
    edges = (
        candidates.filter(col("lacking") <= 0)
        .unionByName(qualified_via_large_crews)
        .select(col("worker").alias("low"), col("partner").alias("high"))
        .union(cohorts.filter(~is_leader).select("leader", "worker"))
    )

    components = connected_components(edges)
    teams = worker_ids.join(components, col("worker") == col("high"), "left").select(
        col("worker").alias("worker_id"), coalesce("low", "worker").alias("team_id")
    )
    team_sizes = teams.groupBy("team_id").agg(F.count("*").alias("team_size"))
    return teams.join(team_sizes.hint("rebalance"), "team_id").select(
        *teams.columns, "team_size"
    )


def count_partners(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Count each worker's distinct ``partners`` across small-crew ``edges`` and large crews.

    ``members`` must include ``others``, the number of other workers in the crew.
    """
    cohorts = assign_cohorts(members)
    cohort_sizes = cohorts.filter(col("worker") == col("leader")).select(
        "worker", "heads"
    )
    leader_jobs = members.join(cohort_sizes, "worker", "left_semi")

    # Everyone in a cohort's largest crew is a partner, so generate pairs only for its other crews.
    largest_crews = leader_jobs.groupBy("worker").agg(
        F.max("others").alias("partners"),
        F.max(struct("others", "job"))["job"].alias("job"),
    )
    other_jobs = leader_jobs.join(largest_crews, ["worker", "job"], "left_anti")
    pairs = (
        pair_large_crew_members(other_jobs, leader_jobs)
        .distinct()
        .toDF("leader", "other")
    )
    largest_crews = largest_crews.withColumnRenamed("worker", "leader").hint(
        "rebalance"
    )
    cohorts_by_job = leader_jobs.select("job", col("worker").alias("other"))
    partners_by_cohort = (
        pairs.join(largest_crews, "leader")
        .join(cohorts_by_job, ["job", "other"], "left_anti")
        .join(cohort_sizes.toDF("other", "heads"), "other")
        .select("leader", col("heads").alias("partners"))
        .union(largest_crews.select("leader", "partners"))
        .groupBy("leader")
        .agg(F.sum("partners").alias("partners"))
    )
    large_crew_partner_counts = cohorts.join(
        partners_by_cohort.hint("rebalance"), "leader"
    )

    # Workers in no large crew default to being their own leader, which avoids null join keys.
    leader_lookup = cohorts.select("worker", "leader")
    small_crew_only_edges = (
        edges.join(leader_lookup, "worker", "left")
        .join(leader_lookup.toDF("partner", "other"), "partner", "left")
        .withColumn("leader", coalesce("leader", "worker"))
        .withColumn("other", coalesce("other", "partner"))
        .join(largest_crews, "leader", "left")
        .join(cohorts_by_job, ["job", "other"], "left_anti")
        .join(pairs, ["leader", "other"], "left_anti")
    )
    return (
        large_crew_partner_counts.select("worker", "partners")
        .union(small_crew_only_edges.select("worker", lit(1)))
        .groupBy("worker")
        .agg(F.sum("partners").alias("partners"))
    )


def worker_centrality(
    spark: SparkSession, input_dir: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each worker's centrality using PageRank weighted by shared jobs.

    Scores average 1 and solve ``score = (1 - damping) + damping * inflow(score)``, where each
    worker's score is distributed to their partners in proportion to shared jobs. The weights are
    symmetric, so the conjugate gradient method converges in about a dozen iterations where power
    iteration takes sixty or more. This variant (Chronopoulos and Gear, 1989) needs one pass per
    iteration. Once no residual exceeds ``tolerance * (1 - damping)``, every score has a relative
    error of at most ``tolerance``.
    """
    paths = resolve_table_paths(spark, input_dir)
    executants = spark.read.schema(schemas.EXECUTANTS).parquet(*paths["executants"])
    scratch_dir = new_scratch_dir(spark)

    small_crew_pairs, members = split_crews(executants)
    pairs = small_crew_pairs.filter(col("worker") < col("partner"))
    edges = pairs.union(pairs.select("partner", "worker", "shared_jobs"))

    # Large crews are not expanded into edges; their scores propagate through a per-crew sum.
    crew_sizes = members.groupBy("job").agg((F.count("*") - 1).alias("others"))
    members = members.join(crew_sizes.hint("rebalance"), "job").filter(
        col("others") > 0
    )
    # Usually there are no large crews; limit(0) lets the optimizer prune them from every iteration.
    members = members.limit(0) if members.isEmpty() else members.checkpoint()

    strengths = (
        edges.select("worker", col("shared_jobs").alias("strength"))
        .union(members.select("worker", "others"))
        .groupBy("worker")
        .agg(F.sum("strength").alias("strength"))
    )
    mean_strength = strengths.agg(avg("strength")).first()[0] or 1.0
    # Scores proportional to strength equal their own inflow, which gives the initial residual.
    state = strengths.withColumn("score", col("strength") / mean_strength).withColumns(
        {
            "residual": (1 - damping) * (1 - col("score")),
            "direction": lit(0.0),
            "direction_effect": lit(0.0),
        }
    )

    residual = col("residual")
    strength = col("strength")
    prev_norm, alpha = float("inf"), 1.0
    for iteration in count():
        contribs = state.select("worker", (residual / strength).alias("offer"))
        edge_inflows = edges.join(contribs, "worker").select(
            col("partner").alias("worker"),
            (col("offer") * col("shared_jobs")).alias("inflow"),
        )
        member_contribs = members.join(contribs, "worker")
        crew_contribs = member_contribs.groupBy("job").agg(
            F.sum("offer").alias("crew_offer")
        )
        crew_inflows = member_contribs.join(
            crew_contribs.hint("rebalance"), "job"
        ).select("worker", (col("crew_offer") - col("offer")).alias("inflow"))
        state_cols = ["strength", "score", "residual", "direction", "direction_effect"]
        state = (
            state.unionByName(
                edge_inflows.union(crew_inflows), allowMissingColumns=True
            )
            .groupBy("worker")
            .agg(
                *[F.max(name).alias(name) for name in state_cols],
                F.sum("inflow").alias("inflow"),
            )
            .select(
                "worker",
                *state_cols,
                (residual - damping * col("inflow")).alias("effect"),
            )
        )

        state.write.parquet(f"{scratch_dir}/scores-{iteration}")
        state = spark.read.schema(state.schema).parquet(
            f"{scratch_dir}/scores-{iteration}"
        )
        metrics = state.agg(
            F.max(F.abs(residual)).alias("worst"),
            F.sum(residual * residual / strength).alias("norm"),
            F.sum(residual * col("effect") / strength).alias("curvature"),
        ).first()
        if (metrics["worst"] or 0.0) <= tolerance * (1 - damping):
            break

        beta = metrics["norm"] / prev_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / alpha
        )
        prev_norm = metrics["norm"]
        state = (
            state.withColumn("direction", residual + beta * col("direction"))
            .withColumn(
                "direction_effect", col("effect") + beta * col("direction_effect")
            )
            .withColumn("score", col("score") + alpha * col("direction"))
            .withColumn("residual", residual - alpha * col("direction_effect"))
        )

    partner_counts = count_partners(edges, members)
    return partner_counts.join(state, "worker").select(
        col("worker").alias("worker_id"), "partners", "score"
    )
