"""Line deduplication with a fixed-depth log template tree (based on Drain; He et al., 2017).

Boilerplate rarely repeats verbatim: "Posted by Ann on 3 May" and "Posted by Bob on 9 May" should
count as duplicates. Lines are therefore reduced to templates in three steps.

1. Tokens that match a variable pattern are masked with wildcards, giving the line's *shape*.
2. The shape is routed to a *leaf* of the tree by its token count and then by its leading tokens.
3. Within a leaf, token support is counted per position. A shape keeps its highest-support tokens
   and the rest are masked too, giving its *template*.

Unlike Drain's online clustering, step 3 is independent of line order, so it is a plain aggregation.
Everything runs in the JVM. Lines are shuffled as 64-bit hashes, and the full texts are shuffled
only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_union,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from crewledger.functions.salting import (
    explode_salt_mask,
    compute_salt,
    aggregate_salt_mask,
)
from crewledger.sources.versions import ensure_checkpoint_dir

WILDCARD = "<*>"

# A token is variable if it contains a digit or looks like an email address or URL.
VARIABLE_TOKEN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"

# Token delimiters other than the plain space.
OTHER_SPACES = r"\t\x0B\f\r\x85\xA0"

# Skew thresholds: a leaf with more lines or tokens is salted across tasks. Results are unaffected.
CROWDED_LEAF = 4096
CROWDED_TOKENS = 1 << 18

# A text is compared with an earlier one only if this fraction of its bytes first appeared there.
COPY_OVERLAP = 0.1

# Words per shingle for near-duplicate detection.
SHINGLE_WORDS = 5


def with_shape(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``shape``, normalising whitespace and masking variable tokens.

    A line with no letters outside its variable tokens, such as a row of numbers, is not masked.
    """
    line, masked = col("line"), col("masked")
    # Few lines need either regex replacement, so guard both with much cheaper character searches.
    is_irregular = line.contains("  ") | line.rlike(f"[{OTHER_SPACES}]")
    clean = when(
        is_irregular, regexp_replace(line, f"[ {OTHER_SPACES}]+", " ")
    ).otherwise(line)
    maybe_variable = line.rlike("[0123456789@/]")
    return (
        lines.withColumn("line", trim(clean))
        .withColumn(
            "masked",
            when(maybe_variable, regexp_replace(line, VARIABLE_TOKEN, WILDCARD)),
        )
        .withColumn("shape", when(masked.rlike(r"\p{L}"), masked).otherwise(line))
        .drop("line", "masked")
    )


def mine_templates(
    shapes: DataFrame, depth: int, similarity: float, min_support: int
) -> DataFrame:
    """Map ``shape_key`` to ``template`` for shapes with enough frequent tokens in their leaf.

    ``shapes`` has one row per shape, with its distinct text count (``texts``), its ``leaf`` and
    whether that leaf is skewed (``is_crowded``). A shape must retain at least the fraction
    ``similarity`` of its tokens, and more than the ``depth`` tokens used to select its leaf. Tokens
    tied in support with the lowest-ranked of those are also retained.
    """
    n_tokens = size("tokens")
    min_tokens = least(n_tokens, greatest(ceil(n_tokens * similarity), lit(depth + 1)))
    is_skewed = col("is_crowded")

    def explode_tokens(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("tokens", split("shape", " "))
            .withColumn("needed", min_tokens.cast("int"))
            .select(
                "shape_key",
                "leaf",
                "texts",
                "needed",
                posexplode("tokens").alias("position", "token"),
            )
            .withColumn("field", xxhash64("leaf", "position", "token"))
        )

    def is_constant(token: Column) -> Column:
        return token["support"] >= element_at("ranked", col("needed"))["support"]

    # The collected list is bounded by the token count of a single line.
    ranked = sort_array(collect_list(struct("support", "field")), asc=False).alias(
        "ranked"
    )

    # Keep each unskewed leaf in one partition so its exploded tokens are never shuffled.
    unskewed = (
        explode_tokens(shapes.filter(~is_skewed).repartition("leaf"))
        .withColumn("support", F.sum("texts").over(Window.partitionBy("leaf", "field")))
        .filter(col("support") >= min_support)
        .groupBy("leaf", "shape_key", "needed")
        .agg(ranked)
    )

    tokens = explode_tokens(shapes.filter(is_skewed)).withColumn(
        "salt", compute_salt("shape_key")
    )
    frequent = (
        tokens.groupBy("field")
        .agg(
            F.sum("texts").alias("support"), aggregate_salt_mask("salt").alias("salts")
        )
        .filter(col("support") >= min_support)
        .select("field", "support", explode_salt_mask("salts").alias("salt"))
    )
    skewed = (
        tokens.join(frequent, ["field", "salt"])
        .groupBy("leaf", "shape_key", "needed")
        .agg(ranked)
    )

    return (
        unskewed.unionByName(skewed)
        .filter(size("ranked") >= col("needed"))
        .select(
            "shape_key", xxhash64(F.filter("ranked", is_constant)).alias("template")
        )
    )


def shingles(text: Column) -> Column:
    """Return the distinct hashes of lowercase word shingles. A short text forms one shingle."""
    words = array(array_remove(split(lower(text), r"(?U)\s+"), ""))

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: F.hash(F.slice(words, start, SHINGLE_WORDS))
        )

    # Passing the words as an argument splits the text once instead of once per shingle.
    return array_distinct(transform(words, hash_shingles)[0])


def attach_candidate_originals(
    drop_lines: DataFrame, docs: DataFrame, row_hash: Column
) -> DataFrame:
    """Aggregate ``drop_lines`` per document and attach the text it may be a near duplicate of.

    ``line_nos`` lists all lines to drop. For a near-duplicate candidate, ``copied`` lists those
    first seen in its most likely original, and ``original`` holds that text's shingles. The join
    reuses the single shuffle of the texts, and adaptive query execution can split the skewed
    partition of a heavily duplicated original.
    """
    drops = (
        drop_lines.groupBy("row_key", col("first.row_key").alias("first"))
        .agg(collect_set("line_no").alias("line_nos"), F.sum("share").alias("share"))
        .groupBy("row_key")
        .agg(
            flatten(collect_list("line_nos")).alias("line_nos"),
            F.max(struct("share", "first", "line_nos")).alias("likeliest"),
        )
    )
    # Non-candidates join on their own key, which distributes them evenly across partitions.
    row_key = col("drops.row_key")
    best_match = col("drops.likeliest")
    is_candidate = best_match["share"] >= COPY_OVERLAP
    join_key = when(is_candidate, best_match["first"]).otherwise(row_key)
    return (
        docs.join(drops.alias("drops"), row_hash == join_key)
        .select(
            row_key.alias("row_key"),
            "drops.line_nos",
            best_match["line_nos"].alias("copied"),
            when(is_candidate, shingles(col("text"))).alias("original"),
        )
        .dropDuplicates(["row_key"])
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 2,
    depth: int = 2,
    similarity: float = 0.65,
    keep_first: bool = False,
    spare_copies_from: float | None = None,
) -> DataFrame:
    """Drop lines from ``text`` whose template occurs in at least ``min_documents`` distinct texts.

    Exact duplicate documents and duplicate rows count as one text and get the same result. Lines
    repeated only within a document are kept. With ``keep_first``, each template is kept in the text
    with the lowest ``doc_id`` (nulls first, ties broken by hash), so it is never removed from the
    corpus entirely.

    Set ``spare_copies_from`` when near-duplicate removal runs downstream, as it could not match
    documents stripped of their shared lines. If the shingle Jaccard similarity between a text and
    the one it overlaps most reaches this threshold, it also keeps the lines first seen in that one.

    Returns one row per input row, with ``n_lines`` and ``n_dropped`` added. Remaining lines keep
    their order and content, and blank lines are always kept. Null text stays null, and a text with
    all lines dropped becomes empty. Texts and lines are compared without truncation. Empty input
    gives empty output. Existing ``n_lines`` and ``n_dropped`` columns are overwritten; other
    columns pass through.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    columns = {name: docs["`" + name.replace("`", "``") + "`"] for name in docs.columns}
    # Both joins with the documents use this hash as the join key. It references every string and
    # numeric column, so both require the same shuffle and Spark reuses the exchange.
    key_fields = [
        field
        for field in docs.schema
        if isinstance(field.dataType, StringType | NumericType)
    ]
    row_hash = xxhash64(*[columns[field.name] for field in key_fields])
    text_lines = split(docs["text"], "\n")

    shape = col("shape")
    n_spaces = octet_length(shape) - octet_length(replace(shape, lit(" ")))
    byte_fraction = (
        try_divide(octet_length("line"), "size").cast("float").alias("share")
    )
    id_columns = ["doc_id", "row_key", "text_key"]
    lines = (
        docs.select(
            "doc_id",
            row_hash.alias("row_key"),
            xxhash64("text").alias("text_key"),
            octet_length("text").alias("size"),
            text_lines.alias("lines"),
        )
        .select(*id_columns, "size", posexplode("lines").alias("line_no", "line"))
        .withColumn("share", byte_fraction)
        .transform(with_shape)
        .select(
            *id_columns,
            *(["share"] if spare_copies_from else []),
            "line_no",
            (n_spaces + 1).alias("n_tokens"),
            xxhash64(n_spaces, substring_index(shape, " ", depth)).alias("leaf"),
            when(shape != "", xxhash64(shape)).alias("shape_key"),
        )
        .checkpoint()
        .filter(col("shape_key").isNotNull())
        .withColumn("salt", compute_salt("row_key", "line_no"))
    )

    # Prune early: most leaves have too few lines to contain a recurring template.
    is_skewed = (count("*") > CROWDED_LEAF) | (F.sum("n_tokens") > CROWDED_TOKENS)
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(
            count("*").alias("leaf_uses"),
            is_skewed.alias("is_crowded"),
            aggregate_salt_mask("salt").alias("salts"),
        )
        .filter(col("leaf_uses") >= min_documents)
        .select(
            "leaf", "leaf_uses", "is_crowded", explode_salt_mask("salts").alias("salt")
        )
    )
    lines = lines.drop("n_tokens").join(frequent_leaves, ["leaf", "salt"]).checkpoint()

    position_hash = xxhash64("row_key", "line_no")
    shapes = lines.groupBy("leaf", "leaf_uses", "is_crowded", "shape_key").agg(
        count("*").alias("uses"),
        count_distinct("text_key").alias("texts"),
        aggregate_salt_mask("salt").alias("salts"),
        min_by("row_key", position_hash).alias("row_key"),
        min_by("line_no", position_hash).alias("line_no"),
    )

    # A shape that is the only one in its leaf is its own template. For each of the others, look up
    # the line text in one representative document.
    line_ref = struct("line_no", "leaf", "is_crowded", "shape_key", "texts")
    line_refs = (
        shapes.filter(col("uses") < col("leaf_uses"))
        .groupBy("row_key")
        .agg(collect_list(line_ref).alias("wanted"))
    )
    resolved_lines = transform(
        "wanted", lambda ref: ref.withField("line", get("lines", ref["line_no"]))
    )
    candidate_shapes = (
        docs.join(line_refs, row_hash == line_refs["row_key"])
        .select(text_lines.alias("lines"), line_refs["wanted"])
        .select(inline(resolved_lines))
        .dropDuplicates(["shape_key"])
        .transform(with_shape)
    )
    templates = shapes.join(
        mine_templates(candidate_shapes, depth, similarity, min_documents),
        "shape_key",
        "left",
    ).select(
        "shape_key",
        coalesce("template", "shape_key").alias("template"),
        explode_salt_mask("salts").alias("salt"),
    )
    occurrences = lines.join(templates, ["shape_key", "salt"])

    recurring_templates = (
        occurrences.groupBy("template", "text_key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("row_key").alias("row_key"),
            aggregate_salt_mask("salt").alias("salts"),
        )
        .groupBy("template")
        .agg(
            count("*").alias("texts"),
            F.min(struct("doc_id", "text_key", "row_key")).alias("first"),
            bit_or("salts").alias("salts"),
        )
        .filter(col("texts") >= min_documents)
        .select("template", "first", explode_salt_mask("salts").alias("salt"))
    )
    drop_lines = occurrences.join(recurring_templates, ["template", "salt"])
    if keep_first:
        drop_lines = drop_lines.filter(col("text_key") != col("first.text_key"))
    if spare_copies_from:
        drops = attach_candidate_originals(drop_lines, docs, row_hash)
    else:
        drops = drop_lines.groupBy("row_key").agg(
            collect_set("line_no").alias("line_nos")
        )

    annotated_docs = docs.join(drops, row_hash == drops["row_key"], "left").select(
        struct(*columns.values()).alias("doc"),
        text_lines.alias("lines"),
        *[drops[name] for name in drops.columns[1:]],
    )
    if spare_copies_from:
        own, original = col("own"), col("original")
        jaccard = size(array_intersect(own, original)) / size(
            array_union(own, original)
        )
        remaining_drops = when(
            jaccard >= spare_copies_from, array_except("line_nos", "copied")
        )
        annotated_docs = annotated_docs.withColumn(
            "own", when(original.isNotNull(), shingles(col("doc.text")))
        ).withColumn("line_nos", coalesce(remaining_drops, "line_nos"))
    keep_idx = array_except(sequence(lit(0), size("lines") - 1), "line_nos")
    cleaned = array_join(
        transform(keep_idx, lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(col("line_nos").isNull(), col("doc.text")).otherwise(cleaned)
    return annotated_docs.select(
        col("doc").withField("text", text).alias("doc"),
        when(col("doc.text") != "", size("lines")).otherwise(0).alias("n_lines"),
        coalesce(array_size("line_nos"), lit(0)).alias("n_dropped"),
    ).select("doc.*", "n_lines", "n_dropped")


def remove_boilerplate(
    spark: SparkSession, input_dir: str, min_documents: int = 2
) -> DataFrame:
    """Return all documents with recurring lines removed, plus total and dropped line counts.

    Each template is kept in the first text containing it, so quoted originals remain intact.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")

    cleaned = drop_recurring_lines(docs, min_documents, keep_first=True)

    return cleaned.withColumn("n_chars", length("text").cast("long"))
