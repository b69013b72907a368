"""Queries that run each corpus operator on a full table with production settings and return a compact result."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.folder import literal_path
from depotflow.llm.decontamination import PositionalIndex, measure_contamination
from depotflow.llm.embedding_dedup import find_near_duplicate_vectors
from depotflow.llm.frames import materialize, workspace
from depotflow.llm.html_extraction import ContentModel, label_pages_from_markup
from depotflow.llm.lexical_search import StratifiedIndex
from depotflow.llm.minhash_dedup import TensoredMinHash
from depotflow.llm.packing import pack_pieces, tokenize_into_pieces
from depotflow.llm.quality import FtrlTrainer
from depotflow.llm.substring_dedup import remove_repeated_passages
from depotflow.llm.suffix_dedup import remove_repeated_bytes
from depotflow.llm.token_shards import write_token_shards
from depotflow.llm.tokens import Vocabulary
from depotflow.llm.url_filter import UrlFilter, parse_rules
from depotflow.llm.warc import WebArchive
from depotflow.llm.whitening import WhiteningModel, identity_error
from depotflow.operators.joins import join_totals
from depotflow.session import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# The token ID appended to each document in packed sequences, and the tokenizer's own end-of-text ID.
SEPARATOR_ID, END_OF_TEXT_ID = 2, 50256

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)

# Scale and zero point used to quantize embeddings to fixed point before whitening.
STEPS_PER_UNIT, ORIGIN = 1024, 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB reference SQL for a query, written for clarity rather than scale."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text("utf-8")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word sequences and return per-document counts and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document counts and a hash of the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag (5-word shingles, similarity threshold 0.75)."""
    return (
        TensoredMinHash()
        .components(read_table(spark, data_dir, "documents"))
        .drop("doc", "root")
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. Labels for a third of the IDs are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = FtrlTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on the pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = ContentModel.fit(label_pages_from_markup(pages)).extract(pages)
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item IDs."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ID matrices with 2,048 columns and return each piece's location."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "shards")
    return write_token_shards(
        docs, output_dir, Vocabulary.from_file(TOKENIZER_FILE, END_OF_TEXT_ID)
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token ID checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        Vocabulary.from_file(TOKENIZER_FILE, SEPARATOR_ID),
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarize each record.

    A revisit record reports the payload size of the response it refers to.
    """
    archive = WebArchive.write(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archive")
    )
    records = archive.read().selectExpr(
        "page_id",
        "payload_digest",
        "record_type",
        "bigint(length(payload)) AS stored_bytes",
        "coalesce(refers_to_record, record_id) AS response",
    )
    is_response = F.col("record_type") == "response"
    payload_size = F.max("stored_bytes")
    original_page_id = F.max(F.when(is_response, F.col("page_id")))
    aggregates = payload_size.alias("payload_bytes"), original_page_id.alias("original")
    resolved_df = join_totals(
        materialize(records), ["response"], ["page_id"], *aggregates
    )
    refers_to = F.when(~is_response, F.col("original")).alias("refers_to")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count, cluster and keep flag at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.9."""
    index = StratifiedIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = parse_rules(
        spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(URL_RULES))).alias("value"))
    )
    return (
        UrlFilter.compile(rules)
        .judge(read_table(spark, data_dir, "pages").select("page_id", "url"))
        .drop("url")
    )


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each finite vector, whiten it along the top 8 principal components and report the whitening error.

    ``deviation`` is the vector's squared distance from the mean, multiplied by ``n`` squared. At a few
    million rows it overflows 64 bits and becomes null; ``wide_deviation`` holds up to 38 digits.
    Vectors with an element too large for fixed point are dropped, as are non-finite vectors.
    """

    def to_fixed_point(element: Column) -> Column:
        scaled = element.cast("double") * STEPS_PER_UNIT
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + ORIGIN)

    vectors = read_table(spark, data_dir, "embeddings")
    with workspace(spark) as materializer:
        vectors = materializer(
            vectors.select(
                "vec_id", F.transform("embedding", to_fixed_point).alias("embedding")
            )
        )
        model = WhiteningModel.fit(vectors, components=8)
        deviation = _squared_deviation(
            model.usable(vectors), model.moments.count
        ).alias("wide_deviation")
        whitened_df = materialize(
            model.transform(vectors).select("vec_id", deviation, "whitened")
        )
    return whitened_df.select(
        "vec_id", "wide_deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.count).cast("bigint").alias("n"),
        F.when(
            F.col("wide_deviation") <= 2**63 - 1, F.col("wide_deviation").cast("bigint")
        ).alias("deviation"),
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(identity_error(whitened_df)).alias("identity_error"),
        "wide_deviation",
    )


def _squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Build an expression for the exact sum of ``(count * x - S)^2`` over the elements ``x`` of an ``embedding``.

    ``S`` is the sum of that dimension across all vectors. Writing ``S = count * q + r`` means the
    per-vector sums involve only ``x - q`` and ``r``, which are small.
    """
    sums = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38)")))
    )
    divmods = [divmod(int(total), count) for _, total in sorted(sums.collect())]
    means, remainders = (
        F.lit([pair[i] for pair in divmods]).cast("array<bigint>") for i in (0, 1)
    )
    centered = F.zip_with("embedding", means, F.try_subtract)
    zero = F.lit(0).cast("bigint")
    sum_squares = F.aggregate(
        centered, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    cross_term = F.aggregate(
        F.zip_with(centered, remainders, F.try_multiply), zero, F.try_add
    )
    square_coef, cross_coef, constant = (
        F.expr(f"{n}BD") for n in (count**2, -2 * count, sum(r**2 for _, r in divmods))
    )
    total = F.try_add(
        F.try_multiply(square_coef, sum_squares), F.try_multiply(cross_coef, cross_term)
    )
    return F.try_add(total, constant).cast("decimal(38)")
