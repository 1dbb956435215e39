"""Corpus jobs: each takes a session and the folder of tables, and returns one row per document."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm import alignment, bpe, conversations, decontam, exact, langid, lexicon, lines, pii, repeats, simhash, tokenfile

from casefile.session import job_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_ranks() -> str:
    """The multilingual byte-level vocabulary."""
    return vocabulary("byte_bpe_multi_50k.tiktoken")


def held_out(doc_id) -> F.Column:
    """A repeatable fifth of the documents, never used to learn languages."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = langid.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", langid.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    both = table(spark, folder, "documents").select("doc_id", bpe.round_trip(spark, F.col("text"), byte_ranks()).alias("found")).select("doc_id", "found.*")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest document of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts, of which the latest document stays."""
    return exact.exact_duplicates(table(spark, folder, "documents"), keep="largest")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    hits = decontam.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds mail addresses, IP addresses, card and phone numbers."""
    found = pii.personal_data(table(spark, folder, "documents"))
    # The filter is SQL because a lambda with a second parameter would get each span's position in it.
    counts = [F.expr(f"size(filter(base, s -> s.kind = {i}))").cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.as_text(F.col("base")), 256).alias("base_sha256"), pii.as_text(F.col("spans")).alias("spans"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that nearly repeat an earlier line of the corpus."""
    found = lines.repeated_lines(table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("bigint").alias("n_removed"), F.col("removed").alias("removed_lines"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed word-level token ids, read it back and digest each document."""
    path = job_folder(spark, "llm/token-files", fresh=True)
    tokenfile.write(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    rows = tokenfile.read(spark, path).select("doc_id", "part", "block", "behind", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return tokenfile.with_start(rows, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of twenty words that stand earlier in the corpus."""
    rest = repeats.without_repeats(table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def lexicon_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids by a lexicon of frequent words, and of the text decoded from them."""
    docs, path = table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json")
    found = docs.select("doc_id", lexicon.round_trip(spark, F.col("text"), path, lexicon.fit(docs, path)).alias("found"))
    return found.select("doc_id", (F.octet_length("found.ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"),
                        F.sha2("found.text", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over one another in each document, and how usual those links are."""
    found = alignment.align(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = alignment.with_link_counts(found.select("doc_id", "n_a", "n_b", F.when(F.col("groups") != "", F.size(F.split("groups", ";"))).otherwise(0).cast("bigint").alias("n_groups"), digest, "same", "pairs"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, the edits that mend it, and a digest of its mended turns."""
    report, repaired = conversations.repair(turns)
    line = F.concat("role", F.lit(":"), "text").alias("line")
    texts = repaired.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("position", line))).alias("lines"))
    digest = F.sha2(F.coalesce(F.array_join("lines.line", "\n"), F.lit("")), 256).alias("repaired_sha256")
    return report.join(texts, "conv", "left").select(F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)
