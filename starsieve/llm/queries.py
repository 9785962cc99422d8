"""Predefined queries over a folder of corpus tables. Each runs one operator over a whole table."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.llm.byte_pairs import Vocabulary, decode_ids, encode_texts
from starsieve.llm.chat import parse_turns, extract_trained_texts
from starsieve.llm.decontamination import contamination_report, find_contamination
from starsieve.llm.language_id import detect_language, learn_profiles
from starsieve.llm.language_model import score_texts, train_language_model
from starsieve.llm.minhash import MinHash
from starsieve.llm.multi_index import nearest_neighbors
from starsieve.llm.near_duplicates import near_duplicate_groups
from starsieve.llm.packing import pack_pieces
from starsieve.llm.secret_scan import PATTERNS, frequent_words, secret_spans
from starsieve.llm.tables import select_texts_with_ids, read_corpus_table
from starsieve.llm.tokenizing import tokenize_pieces
from starsieve.llm.url_rules import apply_url_rules
from starsieve.llm.vector_codes import compress_vectors
from starsieve.llm.warc import read_records, resolve_revisits, write_archives
from starsieve.operators.arrays import create_model_df
from starsieve.operators.skew import join_summary
from starsieve.workspace import scratch_folder

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Embeddings whose id is a multiple of this value form the query set.
QUERY_STEP = 50


def training_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize documents into pieces with the word-level tokenizer. Its folder defaults to ``TOKENIZER_DIR``."""
    tokenizer_file = _tokenizer_file(TOKENIZER_FILE, tokenizer_folder)
    return tokenize_pieces(docs, tokenizer_file, END_ID, SEQUENCE_TOKENS, by_word=True)


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = training_pieces(
        read_corpus_table(spark, folder, "documents"), tokenizer_folder
    )
    checksummed = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed, SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (80% word-bigram Jaccard similarity) and whether it is kept."""
    return near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), MinHash(shingle_words=2)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse each formatted conversation and return digests of its turns and of the text within its loss spans."""
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_trained_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains 80% of a benchmark item's five-word shingles, and which item."""
    docs = read_corpus_table(spark, folder, "documents")
    return contamination_report(
        docs, find_contamination(docs, read_corpus_table(spark, folder, "benchmark"))
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output``, then read them back and report each payload's size and digest."""
    output = output or scratch_folder(spark, "archives")
    records = read_records(
        write_archives(read_corpus_table(spark, folder, "pages"), output), output
    )
    payload_stats = records.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    return resolve_revisits(payload_stats, ["payload_bytes", "payload_digest"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest matching crawl policy rule and verdict."""
    rules = create_model_df(
        spark, dict(zip(("verdict", "host", "path"), zip(*URL_RULES)))
    )
    return apply_url_rules(read_corpus_table(spark, folder, "pages"), rules)


def document_likelihoods(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model on six sevenths of the documents, save it to ``output``, and score all documents.

    Rank documents by ``unseen_score``, which gives no advantage to documents in the training set.
    """
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(7)
    model = train_language_model(
        docs.filter(~held_out), output or scratch_folder(spark, "language-model")
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model, trained_on=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "unseen_score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn language profiles from three quarters of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = _is_held_out(4)
    prediction = detect_language(F.col("text"), learn_profiles(docs.filter(~held_out)))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbors of each query embedding among all embeddings, by cosine similarity."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return nearest_neighbors(
        embeddings.filter(F.col("vec_id") % QUERY_STEP == 0), embeddings, k=5
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's finding count per fixed pattern, a digest of those findings, and all spans."""
    docs = select_texts_with_ids(
        read_corpus_table(spark, folder, "documents"), "doc_id", "text"
    )
    scanned = docs.select(
        "doc_id", secret_spans(F.col("text"), frequent_words(docs)).alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(_filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(_format_spans(_filter_findings(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's eight-part code and squared error, its label's total error, and the codebook digest."""
    compressed = compress_vectors(
        read_corpus_table(spark, folder, "embeddings"), carry=["label"]
    )
    label_errors = compressed.codes.groupBy("carried").agg(
        F.sum("error").alias("label_error"), F.count("*").alias("n")
    )
    digest = sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return join_summary(compressed.codes, label_errors, ["carried"], "n").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and of the decoded text."""
    vocabulary = Vocabulary.from_file(
        _tokenizer_file(BYTE_TOKENIZER_FILE, tokenizer_folder)
    )
    encoded = encode_texts(read_corpus_table(spark, folder, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_held_out(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def _filter_findings(*kinds: str) -> Column:
    return F.filter("found", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
