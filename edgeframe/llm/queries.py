"""Each corpus operator exposed as ``function(spark, data_dir)`` over the tables in ``llm.tables``.

The SQL constants are DuckDB reference queries for the parts of each result that SQL can express.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeframe.llm.decontamination import flag_contaminated
from edgeframe.llm.near_duplicates import near_duplicate_groups
from edgeframe.llm.neighbours import nearest_neighbours
from edgeframe.llm.pieces import encode_pieces
from edgeframe.llm.quality import fit_quality_model, with_statistics
from edgeframe.llm.repeated_spans import remove_repeated_spans
from edgeframe.llm.secret_scan import SECRET_PATTERNS, find_secrets
from edgeframe.llm.tables import read_corpus_table, tokenizer_file
from edgeframe.llm.token_files import read_token_files, write_token_files
from edgeframe.llm.toxicity import fit_toxicity_model
from edgeframe.llm.url_filter import RULE_SCHEMA, classify_urls
from edgeframe.support.frames import create_dataframe
from edgeframe.support.scratch import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Label -> (number of folds, fold held out from training). Documents are assigned to folds by hashing their id.
_HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold = _HELD_OUT_FOLDS[label]
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == held_out_fold


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``doc_id`` and the given labels table column as ``label``, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def piece_report(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_pieces``, the sampled ``piece_ids``, and whether the round trip was ``lossless``."""
    encoded = encode_pieces(docs.select("doc_id", "text"), tokenizer_file(PIECE_MODEL))
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long")
    return encoded.select("doc_id", n_pieces.alias("n_pieces"), "piece_ids", "lossless")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and verify it by decoding."""
    return piece_report(read_corpus_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with a benchmark item, and identify the item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(
           body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2),
           lambda found: length(found) >= 12)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 18)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 16)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its pattern-matched spans, and all its secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("literal"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    return model.score(docs).select(
        "doc_id", _is_held_out("toxic").alias("held_out"), "score", "predicted"
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one retained from each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def token_file_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum.

    Without ``output_dir``, the files go to a scratch path that exists for the lifetime of the application.
    """
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    tokenised_docs = read_token_files(spark, output_dir, packed=True)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


URL_RULES_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each text with its sentence counts."""
    cleaned = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "text", "n_removed", "n_sentences")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out one third of the labels from training."""
    docs = materialize(
        with_statistics(read_corpus_table(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    model = fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return model.score(docs).select(
        "doc_id", _is_held_out("quality").alias("held_out"), "score", "predicted"
    )
