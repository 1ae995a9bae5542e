"""Queries that run each operator on its full table with production settings.

Each query takes a SparkSession and a directory of Parquet tables. Where the result can be expressed
in SQL, a DuckDB reference query follows it, written for readability rather than scale.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2, size

from tallymill.llm.decontamination import find_leaks
from tallymill.llm.language_model import score_texts, train_context_model
from tallymill.llm.main_text import extract_main_text
from tallymill.llm.mixing import mix_sources, compute_sampling_rates
from tallymill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tallymill.llm.repeats import find_repeats
from tallymill.llm.rows import fingerprint, utf8
from tallymill.llm.similar_vectors import find_similar_vectors
from tallymill.llm.tables import read_corpus_table
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.toxicity import SentenceModel, score_toxicity, train_toxicity
from tallymill.llm.unigrams import unigram_scores
from tallymill.llm.urls import apply_url_rules, create_rule_table
from tallymill.operators.joins import null_safe_join

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

# The host, path and verdict of each URL rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(
        regexp_extract_all({_LOWER_SQL.format("text")}, '[^\x20\x09-\x0D]+'), []
    ) AS words
    FROM documents
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most one word in five edited."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(docs, benchmark_items).select("doc_id", "contaminated", "leaks")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentences. Training skips held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir), threshold=0.3)
    held_out = _is_in_fold(2, of=4).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "offences")


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> SentenceModel:
    """Train a toxicity model on 75% of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~_is_in_fold(2, of=4)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled sample as large as the input, weighting each source by sqrt(size)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs, temperature=2.0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(threshold=0.85, shingle_words=5))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED ({_WORDS_SQL}),
shingles AS (
    SELECT DISTINCT row_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT row_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.row_id AS one, b.row_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reach(row_id, reached) AS (
    SELECT row_id, row_id FROM docs
    UNION SELECT row_id, other FROM reach JOIN links ON one = reached
),
components AS (
    SELECT reach.row_id, min(doc_id) AS component_id
    FROM reach JOIN docs ON docs.row_id = reached GROUP BY ALL
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN components USING (row_id) LEFT JOIN sizes USING (row_id)
"""


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each document drops and retains when repeated 400-byte substrings are removed.

    A repeated passage of over 50 words is retained if it is shorter than 400 bytes. The last three
    columns report all repeated passages of over 50 words, whether or not they were removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, min_bytes=400, min_words=51).select(
        "doc_id",
        _n_bytes(),
        expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
        (size("passages") > 0).alias("has_repeated_passage"),
        expr(
            "aggregate(passages, 0L, (n, run) -> n + run.end - run.start) AS n_passage_words"
        ),
        "passages",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram baseline models.

    Both models are trained on 80% of the documents, and the rest are marked as held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumns(
        {"held_out": _is_in_fold(1, of=5), "fingerprint": fingerprint(utf8())}
    )
    train_docs = docs.filter("NOT held_out")
    # Run each model in a separate pass so that no executor holds both in memory at once.
    context_scores = score_texts(
        docs.select("fingerprint", "text"), train_context_model(train_docs)
    )
    scores_by_text = context_scores.drop("text").dropDuplicates(["fingerprint"])
    scored = null_safe_join(
        unigram_scores(docs, train_docs), scores_by_text.hint("merge"), ["fingerprint"]
    )
    baseline_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    return scored.select(
        "doc_id", "held_out", *baseline_columns, "score", "bits_per_byte"
    )


UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE docs AS MATERIALIZED ({_WORDS_SQL}),
checksums(row_id, digits, step, crc) AS (
    SELECT row_id, doc_id::VARCHAR, 0, 4294967295 FROM docs
    UNION ALL
    SELECT row_id, digits, step + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[step // 8 + 1]) >> step % 8) & 1))
    FROM checksums WHERE step < 8 * length(digits)
),
folds AS (
    SELECT row_id, max(step) > 0 AND xor(arg_max(crc, step), 4294967295) % 5 = 1 AS held_out
    FROM checksums GROUP BY ALL
),
tokens AS (
    SELECT row_id, doc_id, held_out, unnest(words || ['']) AS token
    FROM docs JOIN folds USING (row_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_id, doc_id, held_out, n
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its own URL rule, falling back to the rules of its aliases."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


URL_RULE_MATCHES_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS row_id, page_id,
           coalesce({_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count and connected component at cosine similarity >= 0.9."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, vec_id, embedding::DOUBLE[] AS v FROM embeddings
),
usable AS MATERIALIZED (
    FROM vectors
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x != 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.row_id AS one, b.row_id AS other FROM usable a, usable b
    WHERE a.row_id != b.row_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
),
reach(row_id, reached) AS (
    SELECT row_id, row_id FROM vectors
    UNION SELECT row_id, other FROM reach JOIN links ON one = reached
),
components AS (
    SELECT reach.row_id, min(vec_id) AS component_id
    FROM reach JOIN vectors ON vectors.row_id = reached GROUP BY ALL
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = row_id) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN components USING (row_id)
"""


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % of`` equals ``fold``. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _n_bytes() -> Column:
    return length(utf8()).cast("bigint").alias("n_bytes")
